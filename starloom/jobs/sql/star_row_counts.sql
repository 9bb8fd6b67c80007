-- The sizes of the stored star's tables.
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM star_customer
UNION ALL SELECT 'dim_seller', count(*) FROM star_seller
UNION ALL SELECT 'dim_product', count(*) FROM star_product
UNION ALL SELECT 'dim_store', count(*) FROM star_store
UNION ALL SELECT 'dim_supplier', count(*) FROM star_supplier
UNION ALL SELECT 'dim_date', count(*) FROM star_date
UNION ALL SELECT 'fact_sales', count(*) FROM star_fact
