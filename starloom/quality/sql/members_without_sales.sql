-- The members that no sale refers to.
SELECT 'customer' AS dimension, customer_id AS member_id
FROM star_customer ANTI JOIN star_fact USING (customer_id)
UNION ALL
SELECT 'seller' AS dimension, seller_id AS member_id
FROM star_seller ANTI JOIN star_fact USING (seller_id)
UNION ALL
SELECT 'product' AS dimension, product_id AS member_id
FROM star_product ANTI JOIN star_fact USING (product_id)
UNION ALL
SELECT 'store' AS dimension, store_id AS member_id
FROM star_store ANTI JOIN star_fact USING (store_id)
UNION ALL
SELECT 'supplier' AS dimension, supplier_id AS member_id
FROM star_supplier ANTI JOIN star_fact USING (supplier_id)
