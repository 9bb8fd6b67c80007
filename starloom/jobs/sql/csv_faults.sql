-- The bad records of all CSV files, each with its leftmost fault.
SELECT DISTINCT ON (file_id, record_number)
    file_id,
    record_number,
    CASE WHEN fields IS NULL THEN 'shape' WHEN type = 'string' THEN 'length' ELSE 'number' END
        AS reason,
    CASE WHEN fields IS NOT NULL THEN column_name END AS column_name
FROM (SELECT *, fields[field_number] AS text FROM ${csv_records}, ${source_columns})
WHERE fields IS NULL OR text IS NOT NULL AND CASE
    WHEN type = 'string' THEN length(text) > declared_length
    WHEN type LIKE '%int' AND NOT regexp_full_match(text, '[+-]?\d+') THEN true
    WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)') THEN true
    WHEN type = 'int' THEN try_cast(text AS INTEGER) IS NULL
    WHEN type = 'bigint' THEN try_cast(text AS BIGINT) IS NULL
    WHEN type = 'decimal(4,1)' THEN try_cast(text AS DECIMAL(4, 1)) IS NULL
    WHEN type = 'decimal(12,2)' THEN try_cast(text AS DECIMAL(12, 2)) IS NULL
    WHEN type = 'decimal(14,2)' THEN try_cast(text AS DECIMAL(14, 2)) IS NULL
END
ORDER BY file_id, record_number, field_number
