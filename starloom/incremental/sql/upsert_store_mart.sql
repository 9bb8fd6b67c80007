-- The store ranking rebuilt from the corrected fact, beside the earlier ranks.
SELECT
    store_id,
    count(*) AS total_sales,
    sum(sale_total_price)::DOUBLE AS total_revenue,
    (row_number() OVER (ORDER BY sum(sale_total_price) DESC NULLS LAST, store_id))::INTEGER
        AS store_rank,
    earlier.store_rank AS previous_rank
FROM ${upsert_fact_corrections} AS corrected
JOIN star_store USING (store_id)
LEFT JOIN ${mart_sales_by_store} AS earlier USING (store_id)
GROUP BY store_id, earlier.store_rank
