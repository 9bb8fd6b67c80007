-- One row per raw sale and dimension, with the attribute texts and the natural key.
SELECT
    unnest(['customer', 'seller', 'product', 'store', 'supplier']) AS dimension,
    unnest([customer_tuple, seller_tuple, product_tuple, store_tuple, supplier_tuple]) AS texts,
    unnest([customer_nk, seller_nk, product_nk, store_nk, supplier_nk]) AS natural_key,
    unnest([sale_customer_id, sale_seller_id, sale_product_id, NULL, NULL]) AS source_id,
    file_id,
    sale_date_parsed
FROM ${keyed_sales}
