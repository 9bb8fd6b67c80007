-- Every member by its content key, with its dated sales.
SELECT
    dimension,
    sha256(array_to_string([coalesce(strlen(x) || ':' || x, '-') FOR x IN texts], ''))
        AS member_key,
    count(sale_date_parsed) AS fact_rows,
    min(sale_date_parsed) AS first_sale_date
FROM ${sale_members}
GROUP BY dimension, texts
