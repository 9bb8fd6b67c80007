-- The raw rows that each plausibility rule can judge, and those that break it.
WITH verdicts AS (
    SELECT
        customer_age BETWEEN 0 AND 120 AS plausible_age,
        product_rating BETWEEN 0 AND 5 AS rating_on_scale,
        product_price >= 0 AS price_not_negative,
        product_quantity >= 0 AS stock_not_negative,
        sale_quantity <> 0 AS quantity_not_zero,
        sign(sale_quantity) * sign(sale_total_price) >= 0 AS amount_has_sign_of_quantity,
        abs(sale_total_price) <= abs(sale_quantity * product_price::DECIMAL(24, 2))
            AS amount_within_list_price,
        release_date_parsed <= expiry_date_parsed AS released_before_expiry,
        sale_date_parsed <= loaded_at::DATE AS sold_before_arrival
    FROM ${cleaned_sales}
),
counts AS (
    SELECT {'checked': count(COLUMNS(*)), 'failed': count(nullif(COLUMNS(*), true))} AS '\0'
    FROM verdicts
)
SELECT rule, n.checked AS checked_rows, n.failed AS failed_rows, n.failed = 0 AS passed
FROM counts UNPIVOT (n FOR rule IN (COLUMNS(*)))
