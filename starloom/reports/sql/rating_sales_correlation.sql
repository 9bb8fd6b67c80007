-- The correlation of rating and quantity, overall and by category.
SELECT
    if(grouping(category) = 1, 'all', 'category') AS scope,
    category AS product_category,
    count(*) AS sale_count,
    CASE
        WHEN min(rating) < max(rating) AND min(sale_quantity) < max(sale_quantity)
        THEN corr(rating, sale_quantity)
        ELSE 0
    END AS correlation
FROM star_fact JOIN star_product USING (product_id)
WHERE rating IS NOT NULL AND sale_quantity IS NOT NULL
GROUP BY ROLLUP (category)
