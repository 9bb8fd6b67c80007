-- The five best products of the complete CSV files, with the table sizes.
WITH raw_pet_sales AS (
    SELECT *, NULL::TIMESTAMP AS loaded_at
    FROM ${load_csv_files}
    WHERE file_id IN (SELECT file_id FROM ${csv_file_audit} WHERE status = 'ok')
),
sales AS ${keyed_sales}
SELECT
    (row_number() OVER (
        ORDER BY sum(sale_total_price) DESC NULLS LAST, min(product_name) NULLS LAST
    ))::INTEGER AS place,
    first(product_name ORDER BY product_name NULLS FIRST) AS product_name,
    sum(sale_total_price)::DOUBLE AS total_revenue,
    (SELECT count(*) FROM sales) AS raw_rows,
    (SELECT count(sale_date_parsed) FROM sales) AS fact_rows,
    (SELECT count(DISTINCT sale_date_parsed) FROM sales) AS date_rows
FROM sales
WHERE sale_date_parsed IS NOT NULL
GROUP BY product_nk
QUALIFY place <= 5
