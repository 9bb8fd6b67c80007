-- The sales of the trusted files, under the ids that they have in the star of all files.
SELECT * EXCLUDE (file_id) FROM ${resolved_sales} SEMI JOIN ${trusted_files} USING (file_id)
