-- Brute force: the whole panel as known at each release, then its figures.
WITH releases AS (SELECT DISTINCT load_date AS day FROM rate_history),
panel AS (
    SELECT day, entity, year, arg_max(unemployment_rate, load_date) AS rate
    FROM releases JOIN rate_history ON load_date <= day
    WHERE unemployment_rate IS NOT NULL
    GROUP BY day, entity, year
),
figures AS (
    SELECT day, year, SUM(CAST(rate * 1000000 AS HUGEINT)) AS micro, CAST(COUNT(*) AS HUGEINT) AS n, MAX(rate) AS worst_rate
    FROM panel GROUP BY day, year
),
named AS (
    SELECT f.*, (SELECT MIN(entity) FROM panel p WHERE p.day = f.day AND p.year = f.year AND p.rate = f.worst_rate) AS worst_entity,
        first_value(micro) OVER (PARTITION BY year ORDER BY day) AS micro_0, first_value(n) OVER (PARTITION BY year ORDER BY day) AS n_0
    FROM figures f
),
parts AS (SELECT *, micro * n_0 - micro_0 * n AS moved, n * n_0 * 10000 AS whole FROM named)
SELECT
    day AS load_date,
    year,
    CAST(sign(micro) * ((2 * abs(micro) + n * 10000) // (2 * n * 10000)) / 100.0 AS DECIMAL(10, 2)) AS world_avg,
    CAST(n AS BIGINT) AS country_count,
    worst_entity,
    worst_rate,
    CAST(sign(moved) * ((2 * abs(moved) + whole) // (2 * whole)) / 100.0 AS DECIMAL(10, 2)) AS since_first
FROM parts
