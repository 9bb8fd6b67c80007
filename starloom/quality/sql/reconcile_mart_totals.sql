-- The sales and the revenue that each mart omits, by month.
WITH sales AS (
    SELECT
        full_date,
        sale_total_price,
        product_id IN (SELECT product_id FROM star_product) AS mart_sales_by_product,
        product_id IN (SELECT product_id FROM star_product) AS mart_product_quality,
        customer_id IN (SELECT customer_id FROM star_customer) AS mart_sales_by_customer,
        store_id IN (SELECT store_id FROM star_store) AS mart_sales_by_store,
        full_date IS NOT NULL AS mart_sales_by_time,
        supplier_id IN (SELECT supplier_id FROM star_supplier)
            AND product_id IN (SELECT product_id FROM star_product) AS mart_sales_by_supplier
    FROM star_fact LEFT JOIN star_date USING (date_id)
)
SELECT
    table_name,
    year(full_date)::INTEGER AS year,
    month(full_date)::INTEGER AS month,
    count(*) AS fact_rows,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS fact_revenue,
    count(*) FILTER (is_covered IS NOT TRUE) AS omitted_rows,
    coalesce(sum(sale_total_price) FILTER (is_covered IS NOT TRUE), 0)::DECIMAL(24, 2)
        AS omitted_revenue
FROM sales UNPIVOT INCLUDE NULLS (is_covered FOR table_name IN (COLUMNS('^mart_')))
GROUP BY ALL
