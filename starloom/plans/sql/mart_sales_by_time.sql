-- Sales, revenue and the average order per month. The mean is rounded in whole millionths, half
-- away from zero.
SELECT
    year,
    month,
    month_name,
    quarter,
    count(*) AS total_sales,
    sum(sale_total_price)::DOUBLE AS total_revenue,
    avg(sale_quantity) AS avg_order_size,
    sign(sum(sale_total_price)) * (
        (abs(sum(sale_total_price) * 100)::HUGEINT * 20000 // count(sale_total_price) + 1) // 2
    ) / 1e6 AS avg_order_value
FROM star_fact JOIN star_date USING (date_id)
GROUP BY ALL
