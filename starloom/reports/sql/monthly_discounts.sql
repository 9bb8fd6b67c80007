-- Revenue at list price and the discounts given, by month and category.
WITH sales AS (
    SELECT full_date, category, sale_quantity * price::DECIMAL(24, 2) AS listed, sale_total_price
    FROM star_fact JOIN star_product USING (product_id) JOIN star_date USING (date_id)
    WHERE sale_quantity > 0 AND sale_total_price IS NOT NULL AND price IS NOT NULL
)
SELECT
    year(full_date)::INTEGER AS year,
    month(full_date)::INTEGER AS month,
    category AS product_category,
    count(*) AS total_sales,
    count(*) FILTER (sale_total_price < listed) AS discounted_sales,
    sum(listed)::DECIMAL(24, 2) AS list_revenue,
    (sum(listed) - sum(sale_total_price))::DECIMAL(24, 2) AS discount,
    discount::DOUBLE / nullif(list_revenue, 0)::DOUBLE AS discount_rate
FROM sales
GROUP BY 1, 2, 3
