-- The sizes of a star built from the trusted files.
WITH trusted AS (SELECT * FROM raw_pet_sales SEMI JOIN ${trusted_files} USING (file_id))
SELECT * FROM (WITH raw_pet_sales AS (SELECT * FROM trusted) SELECT * FROM ${build_star_schema})
