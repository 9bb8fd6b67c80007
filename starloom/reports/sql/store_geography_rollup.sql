-- Store figures by city, country and in total, with the share of the next level.
WITH levels AS (
    SELECT
        CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END
            AS level,
        country AS store_country,
        city AS store_city,
        count(DISTINCT store_id) AS store_count,
        count(DISTINCT customer_id) AS customer_count,
        count(*) AS total_sales,
        sum(sale_total_price)::DECIMAL(24, 2) AS total_revenue
    FROM star_fact JOIN star_store USING (store_id)
    GROUP BY ROLLUP (country, city)
    HAVING count(*) > 0
)
SELECT part.*, part.total_revenue::DOUBLE / nullif(whole.total_revenue, 0)::DOUBLE AS revenue_share
FROM levels AS part
LEFT JOIN levels AS whole
    ON part.level = 'country' AND whole.level = 'total'
    OR part.level = 'city' AND whole.level = 'country'
        AND part.store_country IS NOT DISTINCT FROM whole.store_country
