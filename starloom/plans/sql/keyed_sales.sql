-- Cleaned sales with the attributes of each member as a list of texts, and its natural key.
WITH tuples AS (
    SELECT
        *,
        [
            customer_first_name, customer_last_name, customer_age::VARCHAR, customer_email,
            customer_country, customer_postal_code, customer_pet_type, customer_pet_name,
            customer_pet_breed, pet_category
        ] AS customer_tuple,
        [
            seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code
        ] AS seller_tuple,
        [
            product_name, product_category, product_price::VARCHAR, product_quantity::VARCHAR,
            product_weight::VARCHAR, product_color, product_size, product_brand, product_material,
            product_description, product_rating::VARCHAR, product_reviews::VARCHAR,
            release_date_parsed::VARCHAR, expiry_date_parsed::VARCHAR
        ] AS product_tuple,
        [
            store_name, store_location, store_city, store_state, store_country, store_phone,
            store_email
        ] AS store_tuple,
        [
            supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
            supplier_city, supplier_country
        ] AS supplier_tuple
    FROM ${cleaned_sales}
)
SELECT
    *,
    sha256(array_to_string([coalesce(x, '<NULL>') FOR x IN customer_tuple], '||')) AS customer_nk,
    sha256(array_to_string([coalesce(x, '<NULL>') FOR x IN seller_tuple], '||')) AS seller_nk,
    sha256(array_to_string([coalesce(x, '<NULL>') FOR x IN product_tuple], '||')) AS product_nk,
    sha256(array_to_string([coalesce(x, '<NULL>') FOR x IN store_tuple], '||')) AS store_nk,
    sha256(array_to_string([coalesce(x, '<NULL>') FOR x IN supplier_tuple], '||')) AS supplier_nk
FROM tuples
