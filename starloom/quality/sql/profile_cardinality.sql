-- The distinct values of candidate business keys, null being a value.
WITH counts AS (
    SELECT
        count(*) AS row_count,
        count(DISTINCT [customer_email]) AS customer_email,
        count(DISTINCT [seller_email]) AS seller_email,
        count(DISTINCT [store_name]) AS store_name,
        count(DISTINCT [store_name, store_city, store_country])
            AS "store_name+store_city+store_country",
        count(DISTINCT [supplier_name, supplier_country])
            AS "supplier_name+supplier_country",
        count(DISTINCT [product_name]) AS product_name,
        count(DISTINCT [product_name, product_category, product_brand])
            AS "product_name+product_category+product_brand",
        count(DISTINCT [sale_date]) AS sale_date
    FROM ${trimmed_sales}
)
SELECT column_set, row_count, distinct_values, row_count = distinct_values AS is_unique
FROM counts UNPIVOT (distinct_values FOR column_set IN (COLUMNS(* EXCLUDE (row_count))))
