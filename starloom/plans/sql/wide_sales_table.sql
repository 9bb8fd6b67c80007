-- Every sale with attributes of its members, or nulls where they are unknown.
SELECT
    sale_id,
    full_date,
    star_customer.email AS customer_email,
    star_customer.country AS customer_country,
    star_customer.pet_type AS customer_pet_type,
    star_seller.email AS seller_email,
    star_product.name AS product_name,
    star_product.category AS product_category,
    star_product.brand AS product_brand,
    star_product.price AS product_price,
    star_store.name AS store_name,
    star_store.city AS store_city,
    star_store.country AS store_country,
    star_supplier.name AS supplier_name,
    star_supplier.country AS supplier_country,
    sale_quantity,
    sale_total_price
FROM star_fact
LEFT JOIN star_customer USING (customer_id)
LEFT JOIN star_seller USING (seller_id)
LEFT JOIN star_product USING (product_id)
LEFT JOIN star_store USING (store_id)
LEFT JOIN star_supplier USING (supplier_id)
LEFT JOIN star_date USING (date_id)
