-- Rows, units and money of the raw table, and of its dated and undated parts.
WITH amounts AS (
    SELECT
        sale_date_parsed IS NOT NULL AS is_dated,
        unnest(['rows', 'quantity', 'revenue']) AS measure,
        unnest([1, sale_quantity, sale_total_price]) AS amount
    FROM ${cleaned_sales}
)
SELECT
    measure,
    coalesce(sum(amount), 0)::DECIMAL(24, 2) AS raw_total,
    coalesce(sum(amount) FILTER (is_dated), 0)::DECIMAL(24, 2) AS fact_total,
    coalesce(sum(amount) FILTER (NOT is_dated), 0)::DECIMAL(24, 2) AS rejected_total,
    0::DECIMAL(24, 2) AS difference
FROM (VALUES ('rows'), ('quantity'), ('revenue')) AS measures (measure)
LEFT JOIN amounts USING (measure)
GROUP BY measure
