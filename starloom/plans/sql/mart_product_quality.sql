-- Rating, reviews, sales and both rating ranks of every product sold.
SELECT
    product_id,
    name AS product_name,
    category AS product_category,
    brand AS product_brand,
    rating::DOUBLE AS avg_rating,
    sum(reviews)::BIGINT AS total_reviews,
    sum(sale_quantity)::BIGINT AS total_sales_qty,
    sum(sale_total_price)::DOUBLE AS total_revenue,
    (row_number() OVER (ORDER BY rating DESC NULLS LAST, product_id))::INTEGER AS rating_rank_best,
    (row_number() OVER (ORDER BY rating NULLS FIRST, product_id))::INTEGER AS rating_rank_worst,
    (SELECT correlation FROM ${rating_sales_correlation} WHERE scope = 'all')
        AS rating_sales_correlation
FROM star_fact JOIN star_product USING (product_id)
GROUP BY product_id, name, category, brand, rating
