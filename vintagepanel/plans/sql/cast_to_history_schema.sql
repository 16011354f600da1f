-- Rows of release 2025-01-01 with a year, cast to the history types.
SELECT CAST(load_date AS DATE) AS load_date, entity, code, year,
       CAST(unemployment_total_pct AS DECIMAL(10,6)) AS unemployment_rate
FROM raw_extract
WHERE load_date = '2025-01-01' AND year IS NOT NULL
