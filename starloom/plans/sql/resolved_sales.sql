-- Dated sales with the positions of their keys among the keys of all raw rows.
SELECT
    dense_rank() OVER (ORDER BY customer_nk) AS customer_id,
    dense_rank() OVER (ORDER BY seller_nk) AS seller_id,
    dense_rank() OVER (ORDER BY product_nk) AS product_id,
    dense_rank() OVER (ORDER BY store_nk) AS store_id,
    dense_rank() OVER (ORDER BY supplier_nk) AS supplier_id,
    dense_rank() OVER (ORDER BY sale_date_parsed NULLS LAST) AS date_id,
    sale_quantity,
    sale_total_price,
    file_id
FROM ${keyed_sales}
QUALIFY sale_date_parsed IS NOT NULL
