-- Files compared by the sorted list of their rows.
WITH files AS (
    SELECT
        file_id,
        count(*) AS row_count,
        count(*) - count(DISTINCT sale) AS repeated_rows,
        min(loaded_at) AS loaded_at,
        list(sale ORDER BY sale) AS content
    FROM (
        SELECT file_id, loaded_at, struct_pack(*COLUMNS(* EXCLUDE (file_id, loaded_at))) AS sale
        FROM raw_pet_sales
    )
    GROUP BY file_id
)
SELECT
    file_id,
    row_count,
    repeated_rows,
    first(file_id) OVER (PARTITION BY content ORDER BY loaded_at, file_id) AS original_file_id,
    original_file_id <> file_id AS is_resent
FROM files
