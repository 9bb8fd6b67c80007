-- Revenue by year, product category and day of the week.
WITH sales AS (
    SELECT full_date, category, dayname(full_date) AS weekday, sale_total_price AS amount
    FROM star_fact JOIN star_product USING (product_id) JOIN star_date USING (date_id)
)
SELECT
    year(full_date)::INTEGER AS year,
    category AS product_category,
    coalesce(sum(amount) FILTER (weekday = 'Sunday'), 0)::DECIMAL(24, 2) AS sunday,
    coalesce(sum(amount) FILTER (weekday = 'Monday'), 0)::DECIMAL(24, 2) AS monday,
    coalesce(sum(amount) FILTER (weekday = 'Tuesday'), 0)::DECIMAL(24, 2) AS tuesday,
    coalesce(sum(amount) FILTER (weekday = 'Wednesday'), 0)::DECIMAL(24, 2) AS wednesday,
    coalesce(sum(amount) FILTER (weekday = 'Thursday'), 0)::DECIMAL(24, 2) AS thursday,
    coalesce(sum(amount) FILTER (weekday = 'Friday'), 0)::DECIMAL(24, 2) AS friday,
    coalesce(sum(amount) FILTER (weekday = 'Saturday'), 0)::DECIMAL(24, 2) AS saturday,
    coalesce(sum(amount), 0)::DECIMAL(24, 2) AS total_revenue
FROM sales
GROUP BY ALL
