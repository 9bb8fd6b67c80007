-- Monthly revenue beside earlier periods. The mean is rounded in whole millionths, half away from
-- zero.
WITH months AS (
    SELECT
        year(full_date)::INTEGER AS year,
        month(full_date)::INTEGER AS month,
        monthname(full_date) AS month_name,
        sum(sale_total_price) AS revenue,
        sign(sum(sale_total_price)) * (
            (abs(sum(sale_total_price) * 100)::HUGEINT * 20000 // count(sale_total_price) + 1) // 2
        ) / 1e6 AS avg_order_value
    FROM star_fact JOIN star_date USING (date_id)
    GROUP BY ALL
)
SELECT
    year,
    month,
    month_name,
    revenue::DOUBLE AS total_revenue,
    avg_order_value,
    (sum(revenue) OVER (by_month RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING))::DOUBLE
        AS previous_month_revenue,
    (sum(revenue) OVER (by_month RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING))::DOUBLE
        AS previous_year_revenue,
    (sum(revenue) OVER (PARTITION BY year ORDER BY month))::DOUBLE AS year_to_date_revenue,
    row_number() OVER (ORDER BY revenue DESC NULLS LAST, year, month) = 1 AS is_best_month
FROM months
WINDOW by_month AS (ORDER BY year * 12 + month)
ORDER BY year, month
