-- The dated raw sales, with the ids that they have in the merged star.
WITH members AS (
    SELECT dimension, natural_key, min(member_id) AS id FROM ${merge_dimension_members} GROUP BY ALL
),
sales AS (SELECT * FROM ${keyed_sales} WHERE sale_date_parsed IS NOT NULL),
dates AS (
    SELECT full_date, min(date_id) AS date_id FROM star_date GROUP BY full_date
    UNION ALL
    SELECT
        full_date,
        (SELECT coalesce(max(date_id), 0) FROM star_date) + row_number() OVER (ORDER BY full_date)
    FROM (SELECT sale_date_parsed AS full_date FROM sales EXCEPT SELECT full_date FROM star_date)
)
SELECT
    customer.id AS customer_id,
    seller.id AS seller_id,
    product.id AS product_id,
    store.id AS store_id,
    supplier.id AS supplier_id,
    date_id,
    sale_quantity,
    sale_total_price
FROM sales
JOIN members AS customer ON customer.dimension = 'customer' AND customer.natural_key = customer_nk
JOIN members AS seller ON seller.dimension = 'seller' AND seller.natural_key = seller_nk
JOIN members AS product ON product.dimension = 'product' AND product.natural_key = product_nk
JOIN members AS store ON store.dimension = 'store' AND store.natural_key = store_nk
JOIN members AS supplier ON supplier.dimension = 'supplier' AND supplier.natural_key = supplier_nk
JOIN dates ON full_date = sale_date_parsed
