-- Per year, areas whose band moved from one band to another since their previous observed year.
WITH newest AS (
    SELECT entity, year, unemployment_rate
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY load_date DESC) AS rn
        FROM rate_history
        WHERE unemployment_rate IS NOT NULL
    ) WHERE rn = 1
),
banded AS (
    SELECT entity, year,
           CASE WHEN unemployment_rate < 4 THEN 'Very Low'
                WHEN unemployment_rate < 8 THEN 'Low'
                WHEN unemployment_rate < 12 THEN 'Moderate'
                WHEN unemployment_rate < 20 THEN 'High'
                ELSE 'Very High' END AS to_category
    FROM newest
),
moves AS (
    SELECT year, lag(to_category) OVER (PARTITION BY entity ORDER BY year) AS from_category, to_category
    FROM banded
)
SELECT year, from_category, to_category, count(*) AS areas
FROM moves
WHERE from_category IS NOT NULL
GROUP BY year, from_category, to_category
