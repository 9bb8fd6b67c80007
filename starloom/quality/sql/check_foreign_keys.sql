-- Null and unmatched ids in the stored and the staged fact.
WITH facts AS (
    SELECT 'star_fact' AS table_name, * FROM star_fact
    UNION ALL BY NAME
    SELECT 'staged_fact' AS table_name, * FROM staged_fact
),
ids AS (
    SELECT table_name, column_name, id
    FROM facts UNPIVOT INCLUDE NULLS (
        id FOR column_name IN (customer_id, seller_id, product_id, store_id, supplier_id, date_id)
    )
),
members (column_name, id) AS (
    SELECT 'customer_id', customer_id FROM star_customer
    UNION ALL SELECT 'seller_id', seller_id FROM star_seller
    UNION ALL SELECT 'product_id', product_id FROM star_product
    UNION ALL SELECT 'store_id', store_id FROM star_store
    UNION ALL SELECT 'supplier_id', supplier_id FROM star_supplier
    UNION ALL SELECT 'date_id', date_id FROM star_date
),
unmatched AS (SELECT *, 1 AS one FROM ids ANTI JOIN members USING (column_name, id)),
checked AS (
    SELECT
        table_name,
        unnest(['customer_id', 'seller_id', 'product_id', 'store_id', 'supplier_id', 'date_id'])
            AS column_name
    FROM (VALUES ('star_fact'), ('staged_fact')) AS tables (table_name)
)
SELECT
    table_name,
    column_name,
    count(one) - count(id) AS null_rows,
    count(id) AS orphan_rows,
    count(DISTINCT id) AS orphan_ids,
    min(id) AS smallest_orphan_id,
    count(id) = 0 AS passed
FROM checked LEFT JOIN unmatched USING (table_name, column_name)
GROUP BY ALL
