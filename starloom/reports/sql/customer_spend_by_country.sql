-- Customers and spending per country, with the median and the best customer.
WITH customers AS (
    SELECT customer_id, country, coalesce(sum(sale_total_price), 0) AS spent
    FROM star_fact JOIN star_customer USING (customer_id)
    GROUP BY ALL
)
SELECT
    country AS customer_country,
    count(*) AS customer_count,
    count(*) / sum(count(*)) OVER () AS customer_share,
    sum(spent)::DECIMAL(24, 2) AS total_spent,
    median(spent::DOUBLE) AS median_spent,
    first(customer_id ORDER BY spent DESC, customer_id) AS top_customer_id
FROM customers
GROUP BY country
