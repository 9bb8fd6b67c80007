-- The exact figures that the customer sketches estimate.
SELECT
    country AS store_country,
    year(full_date)::INTEGER AS year,
    month(full_date)::INTEGER AS month,
    count(*) AS total_sales,
    count(DISTINCT customer_id) AS customers
FROM star_fact JOIN star_store USING (store_id) JOIN star_date USING (date_id)
WHERE customer_id IS NOT NULL
GROUP BY country, year(full_date), ROLLUP (month(full_date))
