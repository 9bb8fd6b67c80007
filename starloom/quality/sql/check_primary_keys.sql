-- Nulls and repeats in the declared keys and in the staged and raw ids.
WITH keys (table_name, column_name, entries) AS (
    SELECT 'star_customer', 'customer_id', coalesce(list(customer_id::VARCHAR), []) FROM star_customer
    UNION ALL
    SELECT 'star_seller', 'seller_id', coalesce(list(seller_id::VARCHAR), []) FROM star_seller
    UNION ALL
    SELECT 'star_product', 'product_id', coalesce(list(product_id::VARCHAR), []) FROM star_product
    UNION ALL
    SELECT 'star_store', 'store_id', coalesce(list(store_id::VARCHAR), []) FROM star_store
    UNION ALL
    SELECT 'star_supplier', 'supplier_id', coalesce(list(supplier_id::VARCHAR), []) FROM star_supplier
    UNION ALL
    SELECT 'star_date', 'date_id', coalesce(list(date_id::VARCHAR), []) FROM star_date
    UNION ALL
    SELECT 'star_date', 'full_date', coalesce(list(full_date::VARCHAR), []) FROM star_date
    UNION ALL
    SELECT 'star_fact', 'sale_id', coalesce(list(sale_id::VARCHAR), []) FROM star_fact
    UNION ALL
    SELECT 'staged_fact', 'sale_id', coalesce(list(sale_id::VARCHAR), []) FROM staged_fact
    UNION ALL
    SELECT 'raw_pet_sales', 'id', coalesce(list(id::VARCHAR), []) FROM raw_pet_sales
)
SELECT
    table_name,
    column_name,
    len(entries) AS row_count,
    row_count - list_count(entries) AS null_rows,
    coalesce(len([n FOR n IN map_values(list_histogram(entries)) IF n > 1]), 0) AS repeated_values,
    (list_count(entries) - list_unique(entries))::BIGINT AS surplus_rows,
    null_rows = 0 AND repeated_values = 0 AS passed
FROM keys
