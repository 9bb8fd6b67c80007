-- Goods sold by supplier country and store country.
WITH suppliers AS (
    SELECT
        star_supplier.country AS supplier_country,
        star_store.country AS store_country,
        supplier_id,
        coalesce(sum(sale_quantity), 0) AS units,
        coalesce(sum(sale_total_price), 0) AS revenue
    FROM star_fact JOIN star_supplier USING (supplier_id) JOIN star_store USING (store_id)
    GROUP BY ALL
)
SELECT
    supplier_country,
    store_country,
    count(*) AS supplier_count,
    sum(units)::BIGINT AS total_quantity,
    sum(revenue)::DECIMAL(24, 2) AS total_revenue,
    first(supplier_id ORDER BY revenue DESC, supplier_id) AS top_supplier_id,
    sum(revenue)::DOUBLE / nullif(sum(sum(revenue)) OVER (PARTITION BY store_country), 0)::DOUBLE
        AS revenue_share
FROM suppliers
GROUP BY supplier_country, store_country
