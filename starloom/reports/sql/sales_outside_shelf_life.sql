-- Each store's sales before a product's release or after its expiry.
WITH findings AS (
    SELECT
        store_id,
        product_id,
        sale_total_price,
        unnest(['before_release', 'after_expiry']) AS finding,
        unnest([release_date - full_date, full_date - expiry_date]) AS days
    FROM star_fact
    JOIN star_product USING (product_id)
    JOIN star_date USING (date_id)
    JOIN star_store USING (store_id)
)
SELECT
    store_id,
    finding,
    count(*) AS total_sales,
    count(DISTINCT product_id) AS product_count,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS total_revenue,
    max(days)::INTEGER AS max_days
FROM findings
WHERE days > 0
GROUP BY ALL
