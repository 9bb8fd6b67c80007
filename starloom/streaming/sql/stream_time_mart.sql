-- The monthly figures of the dated raw sales. The mean is rounded in whole millionths, half away
-- from zero.
SELECT
    year(sale_date_parsed)::INTEGER AS year,
    month(sale_date_parsed)::INTEGER AS month,
    monthname(sale_date_parsed) AS month_name,
    quarter(sale_date_parsed)::INTEGER AS quarter,
    count(*) AS total_sales,
    sum(sale_total_price)::DOUBLE AS total_revenue,
    avg(sale_quantity) AS avg_order_size,
    sign(sum(sale_total_price)) * (
        (abs(sum(sale_total_price) * 100)::HUGEINT * 20000 // count(sale_total_price) + 1) // 2
    ) / 1e6 AS avg_order_value
FROM ${cleaned_sales}
WHERE sale_date_parsed IS NOT NULL
GROUP BY ALL
