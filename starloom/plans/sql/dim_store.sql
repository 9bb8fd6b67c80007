-- One store per natural key, with its least tuple, numbered in key order.
WITH members AS (
    SELECT DISTINCT ON (store_nk)
        store_nk,
        store_name AS name,
        store_location AS location,
        store_city AS city,
        store_state AS state,
        store_country AS country,
        store_phone AS phone,
        store_email AS email
    FROM ${keyed_sales}
    ORDER BY ALL NULLS FIRST
)
SELECT row_number() OVER (ORDER BY store_nk) AS store_id, * EXCLUDE (store_nk)
FROM members
