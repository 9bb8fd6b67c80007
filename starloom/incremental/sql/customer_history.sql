-- The periods in which an e-mail kept its country and postal code.
WITH days AS (
    SELECT DISTINCT ON (email, valid_from)
        translate(customer_email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS email,
        sale_date_parsed AS valid_from,
        customer_country AS country,
        customer_postal_code AS postal_code
    FROM ${cleaned_sales}
    WHERE customer_email <> '' AND sale_date_parsed IS NOT NULL
    ORDER BY loaded_at DESC, country DESC NULLS LAST, postal_code DESC NULLS LAST
),
moves AS (
    SELECT *
    FROM days
    QUALIFY [country, postal_code] IS DISTINCT FROM
        lag([country, postal_code]) OVER (PARTITION BY email ORDER BY valid_from)
)
SELECT
    email,
    (row_number() OVER by_date)::INTEGER AS version,
    country,
    postal_code,
    valid_from,
    lead(valid_from) OVER by_date AS valid_to,
    valid_to IS NULL AS is_current
FROM moves
WINDOW by_date AS (PARTITION BY email ORDER BY valid_from)
