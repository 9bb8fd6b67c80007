-- One seller per natural key, with its least tuple, numbered in key order.
WITH members AS (
    SELECT DISTINCT ON (seller_nk)
        seller_nk,
        seller_first_name AS first_name,
        seller_last_name AS last_name,
        seller_email AS email,
        seller_country AS country,
        seller_postal_code AS postal_code
    FROM ${keyed_sales}
    ORDER BY ALL NULLS FIRST
)
SELECT row_number() OVER (ORDER BY seller_nk) AS seller_id, * EXCLUDE (seller_nk)
FROM members
