-- The nulls in every column of the six marts.
WITH counts AS (
    SELECT 'mart_sales_by_product' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM ${mart_sales_by_product}
    UNION ALL BY NAME
    SELECT 'mart_sales_by_customer' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM ${mart_sales_by_customer}
    UNION ALL BY NAME
    SELECT 'mart_sales_by_time' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM ${mart_sales_by_time}
    UNION ALL BY NAME
    SELECT 'mart_sales_by_store' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM ${mart_sales_by_store}
    UNION ALL BY NAME
    SELECT 'mart_sales_by_supplier' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM ${mart_sales_by_supplier}
    UNION ALL BY NAME
    SELECT 'mart_product_quality' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM ${mart_product_quality}
)
SELECT table_name, column_name, row_count, row_count - filled AS null_rows, null_rows = 0 AS passed
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
