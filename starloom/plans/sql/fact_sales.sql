-- The ids and measures of the dated sales.
SELECT * EXCLUDE (file_id) FROM ${resolved_sales}
