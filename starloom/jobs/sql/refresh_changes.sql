-- The items that differ between the stars of an earlier and a later span of arrivals.
WITH earlier AS (SELECT * FROM raw_pet_sales WHERE loaded_at < '2024-10-01'),
later AS (SELECT * FROM raw_pet_sales WHERE loaded_at >= '2024-04-01'),
old AS (WITH raw_pet_sales AS (SELECT * FROM earlier) SELECT * FROM ${star_items}),
new AS (WITH raw_pet_sales AS (SELECT * FROM later) SELECT * FROM ${star_items})
SELECT
    dimension,
    item_key,
    CASE
        WHEN old.sales IS NULL THEN 'added' WHEN new.sales IS NULL THEN 'removed' ELSE 'changed'
    END AS change,
    old.id AS old_id,
    new.id AS new_id,
    old.sales AS old_sales,
    new.sales AS new_sales,
    old.quantity AS old_quantity,
    new.quantity AS new_quantity,
    old.revenue AS old_revenue,
    new.revenue AS new_revenue
FROM old FULL JOIN new USING (dimension, item_key)
WHERE (old.sales, old.quantity, old.revenue) IS DISTINCT FROM (new.sales, new.quantity, new.revenue)
