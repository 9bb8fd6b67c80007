-- Each store's daily revenue with trailing totals over calendar days.
WITH days AS (
    SELECT
        store_id,
        full_date,
        count(*) AS total_sales,
        coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue
    FROM star_fact JOIN star_store USING (store_id) JOIN star_date USING (date_id)
    GROUP BY ALL
)
SELECT
    *,
    (sum(revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(24, 2) AS revenue_7d,
    (sum(revenue) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(24, 2) AS revenue_28d
FROM days
WINDOW by_day AS (PARTITION BY store_id ORDER BY full_date)
