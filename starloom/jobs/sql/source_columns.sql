-- The position, name, type and declared length of each source column.
SELECT *
FROM (
    VALUES
        (1, 'id', 'bigint', NULL),
        (2, 'customer_first_name', 'string', 100),
        (3, 'customer_last_name', 'string', 100),
        (4, 'customer_age', 'int', NULL),
        (5, 'customer_email', 'string', 200),
        (6, 'customer_country', 'string', 100),
        (7, 'customer_postal_code', 'string', 20),
        (8, 'customer_pet_type', 'string', 50),
        (9, 'customer_pet_name', 'string', 100),
        (10, 'customer_pet_breed', 'string', 100),
        (11, 'seller_first_name', 'string', 100),
        (12, 'seller_last_name', 'string', 100),
        (13, 'seller_email', 'string', 200),
        (14, 'seller_country', 'string', 100),
        (15, 'seller_postal_code', 'string', 20),
        (16, 'product_name', 'string', 100),
        (17, 'product_category', 'string', 50),
        (18, 'product_price', 'decimal(12,2)', NULL),
        (19, 'product_quantity', 'int', NULL),
        (20, 'sale_date', 'string', 20),
        (21, 'sale_customer_id', 'bigint', NULL),
        (22, 'sale_seller_id', 'bigint', NULL),
        (23, 'sale_product_id', 'bigint', NULL),
        (24, 'sale_quantity', 'int', NULL),
        (25, 'sale_total_price', 'decimal(14,2)', NULL),
        (26, 'store_name', 'string', 200),
        (27, 'store_location', 'string', 200),
        (28, 'store_city', 'string', 200),
        (29, 'store_state', 'string', 200),
        (30, 'store_country', 'string', 100),
        (31, 'store_phone', 'string', 50),
        (32, 'store_email', 'string', 200),
        (33, 'pet_category', 'string', 50),
        (34, 'product_weight', 'decimal(12,2)', NULL),
        (35, 'product_color', 'string', 50),
        (36, 'product_size', 'string', 20),
        (37, 'product_brand', 'string', 100),
        (38, 'product_material', 'string', 100),
        (39, 'product_description', 'string', NULL),
        (40, 'product_rating', 'decimal(4,1)', NULL),
        (41, 'product_reviews', 'int', NULL),
        (42, 'product_release_date', 'string', 20),
        (43, 'product_expiry_date', 'string', 20),
        (44, 'supplier_name', 'string', 200),
        (45, 'supplier_contact', 'string', 200),
        (46, 'supplier_email', 'string', 200),
        (47, 'supplier_phone', 'string', 50),
        (48, 'supplier_address', 'string', 200),
        (49, 'supplier_city', 'string', 200),
        (50, 'supplier_country', 'string', 100)
) AS declared (field_number, column_name, type, declared_length)
