-- The rows and the revenue of the six marts.
WITH sizes (table_name, row_count, total_revenue) AS (
    SELECT 'mart_sales_by_product', count(*), sum(total_revenue::DECIMAL(24, 2))
    FROM ${mart_sales_by_product}
    UNION ALL
    SELECT 'mart_sales_by_customer', count(*), sum(total_spent::DECIMAL(24, 2))
    FROM ${mart_sales_by_customer}
    UNION ALL
    SELECT 'mart_sales_by_time', count(*), sum(total_revenue::DECIMAL(24, 2))
    FROM ${mart_sales_by_time}
    UNION ALL
    SELECT 'mart_sales_by_store', count(*), sum(total_revenue::DECIMAL(24, 2))
    FROM ${mart_sales_by_store}
    UNION ALL
    SELECT 'mart_sales_by_supplier', count(*), sum(total_revenue::DECIMAL(24, 2))
    FROM ${mart_sales_by_supplier}
    UNION ALL
    SELECT 'mart_product_quality', count(*), sum(total_revenue::DECIMAL(24, 2))
    FROM ${mart_product_quality}
)
SELECT table_name, row_count, coalesce(total_revenue, 0)::DOUBLE AS total_revenue FROM sizes
