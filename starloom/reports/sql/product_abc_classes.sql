-- Products classed by their cumulative share of revenue.
WITH earners AS (
    SELECT product_id, sum(sale_total_price)::DECIMAL(24, 2) AS total_revenue
    FROM star_fact JOIN star_product USING (product_id)
    GROUP BY product_id
    HAVING total_revenue > 0
),
ranked AS (
    SELECT
        *,
        (row_number() OVER by_revenue)::INTEGER AS product_rank,
        sum(total_revenue) OVER by_revenue AS so_far,
        sum(total_revenue) OVER () AS whole
    FROM earners
    WINDOW by_revenue AS (ORDER BY total_revenue DESC, product_id)
)
SELECT
    product_id,
    total_revenue,
    product_rank,
    so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - total_revenue) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - total_revenue) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
