-- Of each set of equal files, the first that is complete or is an original not known to be faulty.
SELECT arg_min(file_id, (arrival, file_id)) AS file_id
FROM ${resent_files}
JOIN ${check_expected_row_counts} USING (file_id)
JOIN (SELECT file_id, min(loaded_at) AS arrival FROM raw_pet_sales GROUP BY ALL) USING (file_id)
WHERE status = 'complete' OR NOT (is_resent OR status IN ('short', 'over'))
GROUP BY original_file_id
