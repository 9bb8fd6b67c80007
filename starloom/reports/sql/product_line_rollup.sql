-- Product figures by line, brand, category and in total.
WITH sold AS (
    SELECT
        product_id, count(*) AS sales, sum(sale_quantity) AS units, sum(sale_total_price) AS revenue
    FROM star_fact
    GROUP BY product_id
)
SELECT
    CASE grouping(category, brand, name)
        WHEN 0 THEN 'line' WHEN 1 THEN 'brand' WHEN 3 THEN 'category' ELSE 'total'
    END AS level,
    category AS product_category,
    brand AS product_brand,
    name AS product_name,
    count(*) AS product_count,
    sum(sales)::BIGINT AS total_sales,
    sum(units)::BIGINT AS total_quantity,
    sum(revenue)::DECIMAL(24, 2) AS total_revenue,
    avg(rating) AS avg_rating,
    sum(reviews)::BIGINT AS total_reviews
FROM sold JOIN star_product USING (product_id)
GROUP BY ROLLUP (category, brand, name)
HAVING count(*) > 0
