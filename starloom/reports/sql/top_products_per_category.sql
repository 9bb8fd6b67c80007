-- The five best products of each month and category.
WITH monthly AS (
    SELECT
        year(full_date)::INTEGER AS year,
        month(full_date)::INTEGER AS month,
        category AS product_category,
        product_id,
        name AS product_name,
        sum(sale_quantity)::BIGINT AS total_quantity,
        sum(sale_total_price)::DECIMAL(24, 2) AS total_revenue
    FROM star_fact JOIN star_product USING (product_id) JOIN star_date USING (date_id)
    GROUP BY ALL
)
SELECT
    year,
    month,
    product_category,
    (row_number() OVER (
        PARTITION BY year, month, product_category
        ORDER BY total_revenue DESC NULLS LAST, product_id
    ))::INTEGER AS place,
    * EXCLUDE (year, month, product_category)
FROM monthly
QUALIFY place <= 5
