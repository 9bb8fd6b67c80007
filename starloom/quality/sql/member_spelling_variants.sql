-- Attribute tuples that fold to the same spelling. lower() maps single letters only, so Unicode's
-- rules for the dotted capital I and the final sigma are applied first.
WITH tuples AS (SELECT DISTINCT dimension, texts FROM ${sale_members}),
prepared AS (
    SELECT
        dimension,
        [
            regexp_replace(
                replace(trim(text, ' ' || chr(9) || chr(10) || chr(13) || chr(160)), 'İ', 'i̇'),
                '(\pL\pM*)Σ(\PL|$)', '\1ς\2', 'g'
            ) FOR text IN texts
        ] AS texts
    FROM tuples
),
folded AS (
    SELECT dimension, count(*) AS variants
    FROM prepared
    GROUP BY dimension, [nullif(nfc_normalize(lower(text)), '') FOR text IN texts]
)
SELECT
    dimension,
    coalesce(sum(variants), 0)::BIGINT AS tuple_count,
    count(variants) AS folded_count,
    count(*) FILTER (variants > 1) AS split_count,
    coalesce(max(variants), 0) AS max_variants
FROM (SELECT unnest(['customer', 'seller', 'product', 'store', 'supplier']) AS dimension)
LEFT JOIN folded USING (dimension)
GROUP BY dimension
