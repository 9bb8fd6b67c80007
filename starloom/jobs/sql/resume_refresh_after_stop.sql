-- The monthly figures of the rows loaded before July 2024, and of all rows.
SELECT
    phase,
    year(sale_date_parsed)::INTEGER AS year,
    month(sale_date_parsed)::INTEGER AS month,
    count(*) AS total_sales,
    sum(sale_total_price)::DOUBLE AS total_revenue
FROM (SELECT *, unnest(['after_stop', 'after_restart']) AS phase FROM ${cleaned_sales})
WHERE sale_date_parsed IS NOT NULL
    AND (phase = 'after_restart' OR loaded_at < TIMESTAMP '2024-07-01')
GROUP BY ALL
