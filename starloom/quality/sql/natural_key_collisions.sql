-- The natural keys that several attribute tuples share.
SELECT dimension, natural_key, count(DISTINCT texts) AS tuple_count, count(*) AS raw_rows
FROM ${sale_members}
GROUP BY ALL
HAVING tuple_count > 1
