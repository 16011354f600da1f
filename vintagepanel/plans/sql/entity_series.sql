-- Current rate and band per entity and year over the last 34 years.
WITH cur AS (
    SELECT record_id, entity, code, year, unemployment_rate, unemployment_category, prev_year_rate,
           year_over_year_change, trend_direction, global_avg_year, diff_from_global_avg, rank_by_year,
           percentile_by_year, source_load_date, dm_refresh_date, created_at, updated_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY source_load_date DESC) AS rn
        FROM rate_mart
    ) WHERE rn = 1
)
SELECT entity, year, unemployment_rate, unemployment_category
FROM cur
WHERE year >= (SELECT max(year) - 33 FROM rate_mart)
ORDER BY entity, year
