-- The totals of every customer who bought. The mean is rounded in whole millionths, half away from
-- zero.
SELECT
    customer_id,
    email AS customer_email,
    country AS customer_country,
    count(*) AS total_purchases,
    max(sale_id) AS last_sale_id,
    sum(sale_total_price)::DOUBLE AS total_spent,
    sign(sum(sale_total_price)) * (
        (abs(sum(sale_total_price) * 100)::HUGEINT * 20000 // count(sale_total_price) + 1) // 2
    ) / 1e6 AS avg_check
FROM star_fact JOIN star_customer USING (customer_id)
GROUP BY ALL
