-- Each file's loaded rows against its latest announcement.
WITH announced AS (
    SELECT DISTINCT ON (file_id) *
    FROM load_manifest
    ORDER BY announced_at DESC, expected_rows DESC NULLS LAST
),
loaded AS (SELECT file_id, count(*) AS n FROM raw_pet_sales GROUP BY file_id)
SELECT
    file_id,
    expected_rows,
    coalesce(n, 0) AS loaded_rows,
    CASE
        WHEN announced_at IS NULL THEN 'unannounced'
        WHEN expected_rows IS NULL THEN 'no_count'
        WHEN loaded_rows = expected_rows THEN 'complete'
        WHEN loaded_rows = 0 THEN 'missing'
        WHEN loaded_rows < expected_rows THEN 'short'
        ELSE 'over'
    END AS status
FROM announced FULL JOIN loaded USING (file_id)
