-- Rates of release 2025-03-01 in its latest year, rounded to 2 decimals.
SELECT entity, year, round(unemployment_total_pct, 2) AS unemployment_rate
FROM raw_extract
WHERE load_date = '2025-03-01'
  AND year = (SELECT max(year) FROM raw_extract WHERE load_date = '2025-03-01')
ORDER BY unemployment_rate DESC NULLS LAST, entity, year
