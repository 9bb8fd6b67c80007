-- Product pairs that share at least two baskets.
WITH contents AS (
    SELECT DISTINCT [customer_id, store_id, date_id] AS basket, product_id
    FROM star_fact
    WHERE COLUMNS(['customer_id', 'store_id', 'date_id', 'product_id']) IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_baskets,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING pair_baskets >= 2
