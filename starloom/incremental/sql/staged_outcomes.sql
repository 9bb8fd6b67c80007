-- What appending does with each staged row. The ids of new sales are left open.
SELECT
    * EXCLUDE (staged_at),
    CASE
        WHEN sale_id IN (SELECT sale_id FROM star_fact)
            OR count(sale_id) OVER (PARTITION BY sale_id) > 1
        THEN 'duplicate_key'
        WHEN customer_id IS NOT NULL
                AND customer_id NOT IN (SELECT customer_id FROM star_customer)
            OR seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM star_seller)
            OR product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM star_product)
            OR store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM star_store)
            OR supplier_id IS NOT NULL
                AND supplier_id NOT IN (SELECT supplier_id FROM star_supplier)
            OR date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM star_date)
        THEN 'unknown_member'
        WHEN sale_quantity NOT BETWEEN -2147483648 AND 2147483647
            OR abs(round(sale_total_price, 2)) >= 1000000000000
        THEN 'out_of_range'
        ELSE 'appended'
    END AS outcome
FROM staged_fact
