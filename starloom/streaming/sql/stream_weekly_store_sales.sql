-- Each store's weekly sales, apart by whether they came before the week closed.
WITH sales AS (
    SELECT
        *,
        date_trunc('week', sale_date_parsed)::DATE AS week_start,
        loaded_at >= week_start + 10 AS is_late
    FROM ${cleaned_sales}
    WHERE sale_date_parsed IS NOT NULL
)
SELECT
    week_start,
    store_name,
    store_city,
    store_country,
    count(*) FILTER (NOT is_late) AS on_time_sales,
    coalesce(sum(sale_total_price) FILTER (NOT is_late), 0)::DECIMAL(24, 2) AS on_time_revenue,
    count(*) FILTER (is_late) AS late_sales,
    coalesce(sum(sale_total_price) FILTER (is_late), 0)::DECIMAL(24, 2) AS late_revenue
FROM sales
GROUP BY ALL
