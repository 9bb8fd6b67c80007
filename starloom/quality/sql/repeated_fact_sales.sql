-- The groups of stored sales that differ only in sale_id.
SELECT
    min(sale_id) AS first_sale_id,
    max(sale_id) AS last_sale_id,
    count(*) AS copies,
    coalesce(sum(sale_total_price) - sale_total_price, 0)::DECIMAL(24, 2) AS surplus_revenue
FROM star_fact
GROUP BY
    customer_id, seller_id, product_id, store_id, supplier_id, date_id,
    sale_quantity, sale_total_price
HAVING count(*) > 1
