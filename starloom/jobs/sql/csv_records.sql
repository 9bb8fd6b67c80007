-- The records of all CSV files, with their unquoted fields; null for a record out of shape.
WITH cut AS (
    SELECT
        file_id,
        [
            record FOR record IN regexp_extract_all(
                regexp_replace(content, '^[^\n]*\n?', ''), '(?:[^"\n]|"[^"]*(?:"|$))*(?:\n|$)'
            ) IF record <> ''
        ] AS records
    FROM csv_files
),
records AS (
    SELECT
        file_id,
        generate_subscripts(records, 1) AS record_number,
        regexp_replace(unnest(records), '\r?\n?$', '') || ',' AS record
    FROM cut
)
SELECT
    file_id,
    record_number,
    CASE WHEN regexp_full_match(record, '(?:(?:"(?:[^"]|"")*"|[^",]*),){50}') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
        FOR field IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM records
