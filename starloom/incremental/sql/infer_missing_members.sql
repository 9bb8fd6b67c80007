-- The ids in the fact that their dimension lacks, with their sales.
WITH members (dimension, member_id) AS (
    SELECT 'customer', customer_id FROM star_customer
    UNION ALL SELECT 'seller', seller_id FROM star_seller
    UNION ALL SELECT 'product', product_id FROM star_product
    UNION ALL SELECT 'store', store_id FROM star_store
    UNION ALL SELECT 'supplier', supplier_id FROM star_supplier
    UNION ALL SELECT 'date', date_id FROM star_date
),
mentions AS (
    SELECT
        unnest(['customer', 'seller', 'product', 'store', 'supplier', 'date']) AS dimension,
        unnest([customer_id, seller_id, product_id, store_id, supplier_id, date_id]) AS member_id,
        sale_total_price
    FROM star_fact
)
SELECT
    dimension,
    member_id,
    count(*) AS fact_rows,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue,
    dimension <> 'date' AS is_repaired
FROM mentions ANTI JOIN members USING (dimension, member_id)
WHERE member_id IS NOT NULL
GROUP BY dimension, member_id
