-- Sales, customers, revenue and rank of every seller. The mean is rounded in whole millionths, half
-- away from zero.
SELECT
    seller_id,
    concat_ws(' ', first_name, last_name) AS seller_name,
    country AS seller_country,
    count(*) AS total_sales,
    count(DISTINCT customer_id) AS customer_count,
    sum(sale_total_price)::DOUBLE AS total_revenue,
    sign(sum(sale_total_price)) * (
        (abs(sum(sale_total_price) * 100)::HUGEINT * 20000 // count(sale_total_price) + 1) // 2
    ) / 1e6 AS avg_check,
    (row_number() OVER (ORDER BY sum(sale_total_price) DESC NULLS LAST, seller_id))::INTEGER
        AS seller_rank
FROM star_fact JOIN star_seller USING (seller_id)
GROUP BY seller_id, first_name, last_name, country
