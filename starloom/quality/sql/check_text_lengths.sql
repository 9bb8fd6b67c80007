-- Trimmed raw text against the declared lengths.
SELECT
    column_name,
    declared_length,
    max(length(trim(text, ' ')))::INTEGER AS max_length,
    count(*) FILTER (length(trim(text, ' ')) > declared_length) AS too_long_rows,
    too_long_rows = 0 AS passed
FROM ${source_columns} LEFT JOIN ${raw_cells} USING (column_name)
WHERE declared_length IS NOT NULL
GROUP BY column_name, declared_length
