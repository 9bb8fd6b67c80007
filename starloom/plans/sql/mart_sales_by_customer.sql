-- Purchases, spending and rank of every customer who bought. The mean is rounded in whole
-- millionths, half away from zero.
SELECT
    customer_id,
    concat_ws(' ', first_name, last_name) AS customer_name,
    email AS customer_email,
    country AS customer_country,
    age AS customer_age,
    count(*) AS total_purchases,
    sum(sale_total_price)::DOUBLE AS total_spent,
    sign(sum(sale_total_price)) * (
        (abs(sum(sale_total_price) * 100)::HUGEINT * 20000 // count(sale_total_price) + 1) // 2
    ) / 1e6 AS avg_check,
    (row_number() OVER (ORDER BY sum(sale_total_price) DESC NULLS LAST, customer_id))::INTEGER
        AS customer_rank
FROM star_fact JOIN star_customer USING (customer_id)
GROUP BY customer_id, first_name, last_name, email, country, age
