-- Scores from 1 to 5 by the share of customers who are strictly worse.
SELECT
    * EXCLUDE (total_purchases, n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // n)::INTEGER AS spend_score
FROM (SELECT *, count(*) OVER () AS n FROM ${customer_activity})
