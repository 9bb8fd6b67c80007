-- The records, the first fault and the status of every CSV file.
WITH sizes AS (SELECT file_id, count(*) AS n FROM ${csv_records} GROUP BY file_id),
faults AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS n
    FROM ${csv_faults}
    QUALIFY record_number = min(record_number) OVER (PARTITION BY file_id)
)
SELECT
    file_id,
    file_name,
    coalesce(sizes.n, 0) AS records,
    coalesce(faults.n, 0) AS bad_records,
    record_number AS first_bad_record,
    reason,
    column_name,
    CASE
        WHEN bad_records > 0 THEN 'bad_records'
        WHEN expected_rows <> records THEN 'count_mismatch'
        ELSE 'ok'
    END AS status
FROM csv_files LEFT JOIN sizes USING (file_id) LEFT JOIN faults USING (file_id)
