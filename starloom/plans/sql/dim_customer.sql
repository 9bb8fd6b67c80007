-- One customer per natural key, with its least tuple, numbered in key order.
WITH members AS (
    SELECT DISTINCT ON (customer_nk)
        customer_nk,
        customer_first_name AS first_name,
        customer_last_name AS last_name,
        customer_age AS age,
        customer_email AS email,
        customer_country AS country,
        customer_postal_code AS postal_code,
        customer_pet_type AS pet_type,
        customer_pet_name AS pet_name,
        customer_pet_breed AS pet_breed,
        pet_category
    FROM ${keyed_sales}
    ORDER BY ALL NULLS FIRST
)
SELECT row_number() OVER (ORDER BY customer_nk) AS customer_id, * EXCLUDE (customer_nk)
FROM members
