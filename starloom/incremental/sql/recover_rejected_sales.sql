-- The rejected rows whose date has another reading that lies near the arrival of their file.
WITH stripped AS (
    SELECT *, trim(sale_date, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS text
    FROM ${rejected_sales}
    JOIN (SELECT file_id, max(loaded_at)::DATE AS arrival FROM raw_pet_sales GROUP BY ALL)
        USING (file_id)
)
SELECT
    file_id,
    id,
    sale_date,
    CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
            THEN try_strptime(text, '%Y-%m-%d')
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?')
            THEN try_strptime(split_part(text, ' ', 1), '%m/%d/%Y')
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d\d')
            THEN try_strptime(text[:-3] || [
                y FOR y IN range(year(arrival) - 50, year(arrival) + 50)
                IF ends_with(y::VARCHAR, text[-2:])
            ][1], '%m/%d/%Y')
    END::DATE AS full_date,
    sale_quantity,
    sale_total_price
FROM stripped
WHERE arrival - full_date BETWEEN -90 AND 3650
