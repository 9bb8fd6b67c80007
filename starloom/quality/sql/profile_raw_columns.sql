-- Gaps, padding, variety and the commonest value of every source column.
WITH cells AS (SELECT *, trim(text, ' ') AS value FROM ${raw_cells}),
commonest AS (
    SELECT column_name, value AS top_value, count(*) AS n
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT
    column_name,
    count(one) - count(text) AS null_rows,
    count(*) FILTER (text <> value) AS padded_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(DISTINCT value) AS distinct_values,
    top_value,
    coalesce(n, 0) AS top_rows
FROM ${source_columns}
LEFT JOIN cells USING (column_name)
LEFT JOIN commonest USING (column_name)
GROUP BY ALL
