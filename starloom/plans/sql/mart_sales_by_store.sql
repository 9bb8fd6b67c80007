-- Sales, revenue and rank of every store that sold. The mean is rounded in whole millionths, half
-- away from zero.
SELECT
    store_id,
    name AS store_name,
    city AS store_city,
    country AS store_country,
    count(*) AS total_sales,
    sum(sale_total_price)::DOUBLE AS total_revenue,
    sign(sum(sale_total_price)) * (
        (abs(sum(sale_total_price) * 100)::HUGEINT * 20000 // count(sale_total_price) + 1) // 2
    ) / 1e6 AS avg_check,
    (row_number() OVER (ORDER BY sum(sale_total_price) DESC NULLS LAST, store_id))::INTEGER
        AS store_rank
FROM star_fact JOIN star_store USING (store_id)
GROUP BY store_id, name, city, country
