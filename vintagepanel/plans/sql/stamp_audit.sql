-- Audit stamp at 2025-07-04 02:15:00: rows of release 2024-09-01 count as updated.
SELECT record_id, entity, code, year, unemployment_rate, unemployment_category, prev_year_rate,
       year_over_year_change, trend_direction, global_avg_year, diff_from_global_avg, rank_by_year,
       percentile_by_year, source_load_date, DATE '2025-07-04' AS dm_refresh_date,
       CASE WHEN source_load_date = DATE '2024-09-01' THEN created_at
            ELSE TIMESTAMP '2025-07-04 02:15:00' END AS created_at,
       TIMESTAMP '2025-07-04 02:15:00' AS updated_at
FROM rate_mart
