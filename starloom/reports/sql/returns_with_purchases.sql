-- Every return, with the latest purchase by its customer of its product up to that day.
WITH sales AS (SELECT * FROM star_fact LEFT JOIN star_date USING (date_id))
SELECT
    returned.sale_id,
    returned.customer_id,
    returned.product_id,
    returned.full_date AS return_date,
    -returned.sale_quantity::BIGINT AS returned_units,
    -returned.sale_total_price AS refund,
    max(bought.full_date) AS purchase_date,
    min(returned.full_date - bought.full_date)::INTEGER AS days_kept
FROM sales AS returned
LEFT JOIN sales AS bought
    ON bought.customer_id = returned.customer_id
    AND bought.product_id = returned.product_id
    AND bought.full_date <= returned.full_date
    AND bought.sale_quantity > 0
WHERE returned.sale_quantity < 0
GROUP BY ALL
