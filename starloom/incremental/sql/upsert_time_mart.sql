-- The monthly figures of the stored and the raw sales together. The mean is rounded in whole
-- millionths, half away from zero.
WITH sales AS (
    SELECT full_date, sale_quantity, sale_total_price FROM star_fact JOIN star_date USING (date_id)
    UNION ALL
    SELECT sale_date_parsed, sale_quantity, sale_total_price FROM ${cleaned_sales}
)
SELECT
    year(full_date)::INTEGER AS year,
    month(full_date)::INTEGER AS month,
    count(*) AS total_sales,
    sum(sale_total_price)::DOUBLE AS total_revenue,
    avg(sale_quantity) AS avg_order_size,
    sign(sum(sale_total_price)) * (
        (abs(sum(sale_total_price) * 100)::HUGEINT * 20000 // count(sale_total_price) + 1) // 2
    ) / 1e6 AS avg_order_value
FROM sales
WHERE full_date IS NOT NULL
GROUP BY ALL
