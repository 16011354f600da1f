-- Rows of release 2024-12-01 landed and loaded.
SELECT DATE '2024-12-01' AS load_date,
       (SELECT count(*) FROM raw_extract WHERE load_date = '2024-12-01') AS total_rows,
       (SELECT count(*) FROM rate_history WHERE load_date = DATE '2024-12-01') AS inserted_rows
