-- The rows, units and revenue of each accepted CSV file.
SELECT
    file_id,
    count(*) AS loaded_rows,
    sum(sale_quantity)::BIGINT AS total_quantity,
    sum(sale_total_price)::DECIMAL(24, 2) AS total_revenue
FROM ${load_csv_files}
GROUP BY file_id
