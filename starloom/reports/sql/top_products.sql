-- The ten products with the highest revenue.
SELECT product_id, product_name, total_revenue, product_rank
FROM ${mart_sales_by_product}
WHERE product_rank <= 10
