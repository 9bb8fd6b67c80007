-- Sales by pet type, age band and product category, with all subtotals.
SELECT
    grouping(pet_type, age_band, category)::INTEGER AS rolled_up,
    pet_type,
    age_band,
    category AS product_category,
    count(*) AS total_sales,
    count(DISTINCT customer_id) AS customer_count,
    sum(sale_total_price)::DECIMAL(24, 2) AS total_revenue
FROM (SELECT *, if(age BETWEEN 0 AND 120, age // 10 * 10, NULL) AS age_band FROM star_customer)
JOIN star_fact USING (customer_id)
JOIN star_product USING (product_id)
GROUP BY CUBE (pet_type, age_band, category)
HAVING count(*) > 0
