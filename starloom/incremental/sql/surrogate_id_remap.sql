-- The customer ids among the rows loaded before July 2024, and among all rows.
WITH keys AS (
    SELECT customer_nk AS natural_key, min(loaded_at) < TIMESTAMP '2024-07-01' AS is_old
    FROM ${keyed_sales}
    GROUP BY customer_nk
)
SELECT
    natural_key,
    CASE WHEN is_old THEN row_number() OVER (PARTITION BY is_old ORDER BY natural_key) END
        AS old_customer_id,
    row_number() OVER (ORDER BY natural_key) AS new_customer_id
FROM keys
