-- Recency, purchases and spending of every known customer with a dated sale.
SELECT
    customer_id,
    (max(max(full_date)) OVER () - max(full_date))::INTEGER AS recency_days,
    count(DISTINCT full_date) AS purchase_days,
    count(*) AS total_purchases,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS total_spent
FROM star_fact JOIN star_customer USING (customer_id) JOIN star_date USING (date_id)
GROUP BY customer_id
