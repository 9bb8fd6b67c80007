-- The raw rows without a usable sale date, unchanged.
SELECT
    file_id,
    * EXCLUDE (file_id, loaded_at),
    CASE WHEN sale_date IS NULL THEN 'null' ELSE 'malformed' END AS reason
FROM raw_pet_sales AS raw
WHERE NOT EXISTS (
    SELECT 1
    FROM ${cleaned_sales} AS cleaned
    WHERE cleaned.sale_date = trim(raw.sale_date, ' ') AND cleaned.sale_date_parsed IS NOT NULL
)
