-- History rows of the 15 entities with the highest recent mean in the mart.
WITH cur AS (
    SELECT record_id, entity, code, year, unemployment_rate, unemployment_category, prev_year_rate,
           year_over_year_change, trend_direction, global_avg_year, diff_from_global_avg, rank_by_year,
           percentile_by_year, source_load_date, dm_refresh_date, created_at, updated_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY source_load_date DESC) AS rn
        FROM rate_mart
    ) WHERE rn = 1
),
recent AS (
    SELECT entity,
           CASE WHEN count(unemployment_rate) > 0 THEN
               CAST(CAST(((2 * abs(sum(CAST(unemployment_rate * 1000000 AS HUGEINT))) * 10000 + count(unemployment_rate))
                          // (2 * count(unemployment_rate))) * sign(sum(CAST(unemployment_rate * 1000000 AS HUGEINT))) AS DECIMAL(38,0))
                    * 0.0000000001 AS DECIMAL(14,10)) END AS avg_unemployment_last_5_years
    FROM cur
    WHERE year >= (SELECT max(year) - 5 FROM rate_mart)
    GROUP BY entity
),
best AS (
    SELECT entity, CAST(row_number() OVER (ORDER BY avg_unemployment_last_5_years DESC NULLS FIRST, entity) AS INTEGER) AS rank_position,
           avg_unemployment_last_5_years
    FROM recent
    ORDER BY avg_unemployment_last_5_years DESC NULLS FIRST, entity
    LIMIT 15
)
SELECT load_date, entity, code, year, unemployment_rate, created_at FROM rate_history
WHERE entity IN (SELECT entity FROM best)
