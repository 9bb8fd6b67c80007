-- The natural keys of every raw sale.
SELECT file_id, id, customer_nk, seller_nk, product_nk, store_nk, supplier_nk FROM ${keyed_sales}
