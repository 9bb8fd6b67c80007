-- The raw rows and their missing or unusable dates.
SELECT
    count(*) AS raw_rows,
    count(*) - count(sale_date) AS null_sale_dates,
    count(*) - count(sale_date_parsed) AS invalid_sale_dates,
    count(product_release_date) - count(release_date_parsed) AS malformed_release_dates,
    count(product_expiry_date) - count(expiry_date_parsed) AS malformed_expiry_dates
FROM ${cleaned_sales}
