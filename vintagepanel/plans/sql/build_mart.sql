-- Mart rows from the whole history: newest non-null version per (entity, year),
-- previous observed rate, exact yearly mean and deviation, rank, percent rank,
-- band and trend; every decimal rounded once, half away from zero.
WITH newest AS (
    SELECT entity, code, year, unemployment_rate, load_date AS source_load_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY load_date DESC) AS rn
        FROM rate_history
        WHERE unemployment_rate IS NOT NULL
    ) WHERE rn = 1
),
stats AS (
    SELECT n.*,
           lag(unemployment_rate) OVER (PARTITION BY entity ORDER BY year) AS prev,
           CAST(unemployment_rate * 1000000 AS HUGEINT) AS micro,
           sum(CAST(unemployment_rate * 1000000 AS HUGEINT)) OVER (PARTITION BY year) AS year_micro,
           count(*) OVER (PARTITION BY year) AS year_n,
           rank() OVER (PARTITION BY year ORDER BY unemployment_rate DESC) AS rank_desc,
           rank() OVER (PARTITION BY year ORDER BY unemployment_rate) - 1 AS lower
    FROM newest n
)
SELECT entity, code, year, unemployment_rate, source_load_date,
       CASE WHEN unemployment_rate < 4 THEN 'Very Low'
            WHEN unemployment_rate < 8 THEN 'Low'
            WHEN unemployment_rate < 12 THEN 'Moderate'
            WHEN unemployment_rate < 20 THEN 'High'
            ELSE 'Very High' END AS unemployment_category,
       CAST(prev AS DECIMAL(5,2)) AS prev_year_rate,
       CAST(unemployment_rate - prev AS DECIMAL(5,2)) AS year_over_year_change,
       CASE WHEN prev IS NULL THEN 'No previous data'
            WHEN unemployment_rate < prev THEN 'Improving'
            WHEN unemployment_rate > prev THEN 'Worsening'
            ELSE 'Stable' END AS trend_direction,
       CASE WHEN year_n > 0 THEN CAST(CAST(((2 * abs(year_micro) + year_n * 10000) // (2 * year_n * 10000)) * sign(year_micro) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS global_avg_year,
       CAST(CAST(((2 * abs(micro * year_n - year_micro) + year_n * 10000) // (2 * year_n * 10000)) * sign(micro * year_n - year_micro) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS diff_from_global_avg,
       CAST(rank_desc AS INTEGER) AS rank_by_year,
       CAST(CAST(CASE WHEN year_n <= 1 THEN 0 ELSE (2 * lower * 1000 + (year_n - 1)) // (2 * (year_n - 1)) END AS DECIMAL(38,0)) * 0.001 AS DECIMAL(5,3)) AS percentile_by_year
FROM stats
