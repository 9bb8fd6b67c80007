-- The sizes of the seven star tables.
WITH sizes AS (
    SELECT
        count(DISTINCT customer_nk) AS dim_customer,
        count(DISTINCT seller_nk) AS dim_seller,
        count(DISTINCT product_nk) AS dim_product,
        count(DISTINCT store_nk) AS dim_store,
        count(DISTINCT supplier_nk) AS dim_supplier,
        count(DISTINCT sale_date_parsed) AS dim_date,
        count(sale_date_parsed) AS fact_sales
    FROM ${keyed_sales}
)
SELECT * FROM sizes UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
