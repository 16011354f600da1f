-- Landed rows with a year, loading columns.
SELECT load_date, entity, code, year, unemployment_total_pct AS unemployment_rate FROM raw_extract
WHERE year IS NOT NULL
