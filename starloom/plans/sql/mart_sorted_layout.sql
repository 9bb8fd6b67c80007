-- The rows of the five member marts, numbered along their sort keys.
WITH marts (mart, member_id, sort_group, sort_value) AS (
    SELECT 'mart_sales_by_product', product_id, product_category, total_revenue
    FROM ${mart_sales_by_product}
    UNION ALL
    SELECT 'mart_sales_by_customer', customer_id, customer_country, total_spent
    FROM ${mart_sales_by_customer}
    UNION ALL
    SELECT 'mart_sales_by_store', store_id, store_country, total_revenue
    FROM ${mart_sales_by_store}
    UNION ALL
    SELECT 'mart_sales_by_supplier', supplier_id, supplier_country, total_revenue
    FROM ${mart_sales_by_supplier}
    UNION ALL
    SELECT 'mart_product_quality', product_id, product_category, avg_rating
    FROM ${mart_product_quality}
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY mart ORDER BY sort_group NULLS FIRST, sort_value NULLS FIRST, member_id
    ) AS position
FROM marts
