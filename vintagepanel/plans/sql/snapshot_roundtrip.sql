-- The landed rows of release 2025-05-01, unchanged.
SELECT load_date, entity, code, year, unemployment_total_pct FROM raw_extract WHERE load_date = '2025-05-01'
