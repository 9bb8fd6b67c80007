-- The days on which something was sold.
SELECT
    row_number() OVER (ORDER BY full_date) AS date_id,
    full_date,
    day(full_date)::INTEGER AS day,
    month(full_date)::INTEGER AS month,
    year(full_date)::INTEGER AS year,
    quarter(full_date)::INTEGER AS quarter,
    (dayofweek(full_date) + 1)::INTEGER AS day_of_week,
    monthname(full_date) AS month_name
FROM (SELECT DISTINCT sale_date_parsed AS full_date FROM ${cleaned_sales})
WHERE full_date IS NOT NULL
