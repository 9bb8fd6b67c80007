-- The stored members, and the new ones numbered after them in key order.
WITH tuples (dimension, member_id, texts) AS (
    SELECT 'customer', customer_id, [
        first_name, last_name, age::VARCHAR, email, country, postal_code, pet_type, pet_name,
        pet_breed, pet_category
    ] FROM star_customer
    UNION ALL
    SELECT 'seller', seller_id, [
        first_name, last_name, email, country, postal_code
    ] FROM star_seller
    UNION ALL
    SELECT 'product', product_id, [
        name, category, price::VARCHAR, quantity::VARCHAR, weight::VARCHAR, color, size, brand,
        material, description, rating::VARCHAR, reviews::VARCHAR, release_date::VARCHAR,
        expiry_date::VARCHAR
    ] FROM star_product
    UNION ALL
    SELECT 'store', store_id, [
        name, location, city, state, country, phone, email
    ] FROM star_store
    UNION ALL
    SELECT 'supplier', supplier_id, [
        name, contact, email, phone, address, city, country
    ] FROM star_supplier
),
stored AS (
    SELECT
        dimension,
        member_id,
        sha256(array_to_string([coalesce(x, '<NULL>') FOR x IN texts], '||')) AS natural_key
    FROM tuples
),
unknown AS (
    SELECT dimension, natural_key FROM ${sale_members}
    EXCEPT
    SELECT dimension, natural_key FROM stored
),
largest AS (SELECT dimension, max(member_id) AS id FROM stored GROUP BY dimension)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT
    dimension,
    coalesce(id, 0) + row_number() OVER (PARTITION BY dimension ORDER BY natural_key),
    natural_key,
    true
FROM unknown LEFT JOIN largest USING (dimension)
