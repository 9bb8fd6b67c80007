-- Every value of the source columns as untrimmed text.
SELECT *, 1 AS one
FROM (SELECT COLUMNS(* EXCLUDE (file_id, loaded_at))::VARCHAR FROM raw_pet_sales)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
