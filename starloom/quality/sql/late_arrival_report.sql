-- Rows, revenue and delays by the month of sale and the month of arrival.
SELECT
    date_trunc('month', sale_date_parsed)::DATE AS sale_month,
    date_trunc('month', loaded_at)::DATE AS load_month,
    count(*) AS row_count,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue,
    min(delay)::INTEGER AS min_delay_days,
    max(delay)::INTEGER AS max_delay_days,
    avg(delay) AS avg_delay_days
FROM (SELECT *, loaded_at::DATE - sale_date_parsed AS delay FROM ${cleaned_sales})
WHERE sale_date_parsed IS NOT NULL
GROUP BY ALL
