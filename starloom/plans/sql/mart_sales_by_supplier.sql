-- Units, revenue and rank of every supplier of known products. The mean is rounded in whole
-- millionths, half away from zero.
SELECT
    supplier_id,
    star_supplier.name AS supplier_name,
    country AS supplier_country,
    sum(sale_quantity)::BIGINT AS total_products_sold,
    sum(sale_total_price)::DOUBLE AS total_revenue,
    sign(sum(price)) * (
        (abs(sum(price) * 100)::HUGEINT * 20000 // count(price) + 1) // 2
    ) / 1e6 AS avg_product_price,
    (row_number() OVER (ORDER BY sum(sale_total_price) DESC NULLS LAST, supplier_id))::INTEGER
        AS supplier_rank
FROM star_fact JOIN star_supplier USING (supplier_id) JOIN star_product USING (product_id)
GROUP BY supplier_id, star_supplier.name, country
