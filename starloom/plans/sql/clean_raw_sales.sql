-- Raw sales with trimmed text and parsed dates.
SELECT * EXCLUDE (loaded_at) FROM ${cleaned_sales}
