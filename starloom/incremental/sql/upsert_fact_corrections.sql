-- The fact after the latest usable statement of each sale has been merged in.
WITH winners AS (
    SELECT DISTINCT ON (sale_id)
        * EXCLUDE (staged_at) REPLACE (
            sale_quantity::INTEGER AS sale_quantity,
            round(sale_total_price, 2)::DECIMAL(14, 2) AS sale_total_price
        )
    FROM staged_fact
    WHERE sale_id IS NOT NULL
        AND coalesce(sale_quantity, 0) BETWEEN -2147483648 AND 2147483647
        AND abs(round(coalesce(sale_total_price, 0), 2)) < 1000000000000
    ORDER BY
        staged_at DESC, customer_id DESC, seller_id DESC, product_id DESC, store_id DESC,
        supplier_id DESC, date_id DESC, sale_quantity DESC, sale_total_price DESC
),
changed AS (SELECT * FROM winners EXCEPT SELECT * FROM star_fact)
SELECT *, if(sale_id IN (SELECT sale_id FROM star_fact), 'updated', 'inserted') AS change
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM star_fact ANTI JOIN changed USING (sale_id)
