-- The activity of each month's new customers in the months after.
WITH sales AS (
    SELECT
        customer_id,
        full_date,
        sale_total_price,
        date_trunc('month', min(full_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM star_fact JOIN star_customer USING (customer_id) JOIN star_date USING (date_id)
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, full_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
