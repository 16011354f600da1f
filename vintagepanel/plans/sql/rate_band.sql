-- Newest versions with their rate band; a cut value belongs to the higher band.
WITH newest AS (
    SELECT entity, code, year, unemployment_rate, load_date AS source_load_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY load_date DESC) AS rn
        FROM rate_history
        WHERE unemployment_rate IS NOT NULL
    ) WHERE rn = 1
)
SELECT entity, year, unemployment_rate,
       CASE WHEN unemployment_rate < 4 THEN 'Very Low'
            WHEN unemployment_rate < 8 THEN 'Low'
            WHEN unemployment_rate < 12 THEN 'Moderate'
            WHEN unemployment_rate < 20 THEN 'High'
            ELSE 'Very High' END AS unemployment_category
FROM newest
