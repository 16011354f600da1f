-- Per release, its rows of its latest year with the rounded rate and its position.
WITH last_year AS (
    SELECT load_date, max(year) AS year FROM rate_history GROUP BY load_date
),
rows AS (
    SELECT h.load_date, h.entity, h.year, CAST(h.unemployment_rate AS DECIMAL(10,2)) AS unemployment_rate
    FROM rate_history h JOIN last_year l ON h.load_date = l.load_date AND h.year = l.year
)
SELECT load_date, entity, year, unemployment_rate,
       CASE WHEN unemployment_rate IS NOT NULL THEN
           CAST(rank() OVER (PARTITION BY load_date ORDER BY unemployment_rate DESC NULLS LAST) AS INTEGER) END AS position
FROM rows
