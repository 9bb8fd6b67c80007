-- The members and the months with sales of the raw table's star, with their figures.
WITH mentions AS (
    SELECT
        unnest(['customer', 'seller', 'product', 'store', 'supplier', 'month']) AS dimension,
        unnest([
            customer_nk, seller_nk, product_nk, store_nk, supplier_nk,
            strftime(sale_date_parsed, '%Y-%m')
        ]) AS item_key,
        sale_date_parsed IS NOT NULL AS is_sale,
        sale_quantity,
        sale_total_price
    FROM ${keyed_sales}
)
SELECT
    dimension,
    item_key,
    if(dimension = 'month', NULL, rank() OVER (PARTITION BY dimension ORDER BY item_key)) AS id,
    count(*) FILTER (is_sale) AS sales,
    sum(sale_quantity) FILTER (is_sale)::BIGINT AS quantity,
    sum(sale_total_price) FILTER (is_sale)::DECIMAL(24, 2) AS revenue
FROM mentions
WHERE item_key IS NOT NULL
GROUP BY dimension, item_key
