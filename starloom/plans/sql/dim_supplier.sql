-- One supplier per natural key, with its least tuple, numbered in key order.
WITH members AS (
    SELECT DISTINCT ON (supplier_nk)
        supplier_nk,
        supplier_name AS name,
        supplier_contact AS contact,
        supplier_email AS email,
        supplier_phone AS phone,
        supplier_address AS address,
        supplier_city AS city,
        supplier_country AS country
    FROM ${keyed_sales}
    ORDER BY ALL NULLS FIRST
)
SELECT row_number() OVER (ORDER BY supplier_nk) AS supplier_id, * EXCLUDE (supplier_nk)
FROM members
