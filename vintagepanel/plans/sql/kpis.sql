-- Headline of the mart's latest year: exact mean, areas, worst area and its rate.
WITH cur AS (
    SELECT record_id, entity, code, year, unemployment_rate, unemployment_category, prev_year_rate,
           year_over_year_change, trend_direction, global_avg_year, diff_from_global_avg, rank_by_year,
           percentile_by_year, source_load_date, dm_refresh_date, created_at, updated_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY source_load_date DESC) AS rn
        FROM rate_mart
    ) WHERE rn = 1
)
SELECT year,
       CASE WHEN count(unemployment_rate) > 0 THEN CAST(CAST(((2 * abs(sum(CAST(unemployment_rate * 1000000 AS HUGEINT))) + count(unemployment_rate) * 10000) // (2 * count(unemployment_rate) * 10000)) * sign(sum(CAST(unemployment_rate * 1000000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS world_avg,
       count(DISTINCT entity) AS country_count,
       first(entity ORDER BY unemployment_rate DESC, entity) AS worst_entity,
       max(unemployment_rate) AS worst_rate
FROM cur
WHERE unemployment_rate IS NOT NULL
  AND year = (SELECT max(year) FROM rate_mart)
GROUP BY year
