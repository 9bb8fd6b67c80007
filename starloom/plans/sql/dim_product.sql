-- One product per natural key, with its least tuple, numbered in key order.
WITH members AS (
    SELECT DISTINCT ON (product_nk)
        product_nk,
        product_name AS name,
        product_category AS category,
        product_price AS price,
        product_quantity AS quantity,
        product_weight AS weight,
        product_color AS color,
        product_size AS size,
        product_brand AS brand,
        product_material AS material,
        product_description AS description,
        product_rating AS rating,
        product_reviews AS reviews,
        release_date_parsed AS release_date,
        expiry_date_parsed AS expiry_date
    FROM ${keyed_sales}
    ORDER BY ALL NULLS FIRST
)
SELECT row_number() OVER (ORDER BY product_nk) AS product_id, * EXCLUDE (product_nk)
FROM members
