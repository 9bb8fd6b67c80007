-- Each trimmed sale once.
SELECT DISTINCT * EXCLUDE (file_id, loaded_at) FROM ${trimmed_sales}
