-- Units, revenue, averages and rank of every product sold.
SELECT
    product_id,
    name AS product_name,
    category AS product_category,
    brand AS product_brand,
    sum(sale_quantity)::BIGINT AS total_quantity_sold,
    sum(sale_total_price)::DOUBLE AS total_revenue,
    avg(price) AS avg_price,
    avg(rating) AS avg_rating,
    avg(reviews) AS avg_reviews,
    (row_number() OVER (ORDER BY sum(sale_total_price) DESC NULLS LAST, product_id))::INTEGER
        AS product_rank
FROM star_fact JOIN star_product USING (product_id)
GROUP BY product_id, name, category, brand
