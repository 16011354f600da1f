-- One row per landed row with a year and rule it breaks.
SELECT load_date, entity, code, year, unemployment_total_pct AS rate, rule
FROM (
    SELECT *, 'null_entity' AS rule FROM raw_extract WHERE entity IS NULL
    UNION ALL SELECT *, 'long_entity' FROM raw_extract WHERE length(entity) > 255
    UNION ALL SELECT *, 'long_code' FROM raw_extract WHERE length(code) > 10
    UNION ALL SELECT *, 'rate_overflow' FROM raw_extract WHERE abs(unemployment_total_pct) >= 9999.9999995
)
WHERE year IS NOT NULL
