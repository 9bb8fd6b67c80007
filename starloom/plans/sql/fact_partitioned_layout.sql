-- The fourth quarter of 2023 by month, product category and store country.
SELECT
    month(full_date)::INTEGER AS month,
    category AS product_category,
    country AS store_country,
    count(*) AS total_sales,
    sum(sale_quantity)::BIGINT AS total_quantity,
    sum(sale_total_price)::DOUBLE AS total_revenue
FROM star_fact
JOIN star_date USING (date_id)
JOIN star_product USING (product_id)
JOIN star_store USING (store_id)
WHERE full_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
GROUP BY ALL
