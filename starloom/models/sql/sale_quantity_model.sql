-- Ridge regression of quantity on rating and log price, with its error on the sales.
WITH sales AS (
    SELECT category, rating::DOUBLE AS r, ln(price) AS p, sale_quantity AS q
    FROM star_fact JOIN star_product USING (product_id)
    WHERE sale_quantity > 0 AND rating IS NOT NULL AND price > 0
),
moments AS (
    SELECT
        category,
        avg(r) AS mean_r,
        avg(p) AS mean_p,
        avg(q) AS mean_q,
        var_pop(r) + 0.01 AS rr,
        var_pop(p) + 0.01 AS pp,
        covar_pop(r, p) AS rp,
        covar_pop(r, q) AS rq,
        covar_pop(p, q) AS pq
    FROM sales
    GROUP BY category
),
fits AS (
    SELECT
        category AS product_category,
        (rq * pp - pq * rp) / (rr * pp - rp * rp) AS rating_slope,
        (pq - rp * rating_slope) / pp AS log_price_slope,
        mean_q - rating_slope * mean_r - log_price_slope * mean_p AS intercept
    FROM moments
)
SELECT
    product_category,
    count(*) AS sale_count,
    intercept,
    rating_slope,
    log_price_slope,
    sqrt(avg(pow(q - intercept - rating_slope * r - log_price_slope * p, 2))) AS rmse
FROM fits JOIN sales ON product_category IS NOT DISTINCT FROM category
GROUP BY ALL
