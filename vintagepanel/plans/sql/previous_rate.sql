-- Newest versions with the entity's previous observed rate (gaps not filled).
WITH newest AS (
    SELECT entity, code, year, unemployment_rate, load_date AS source_load_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY load_date DESC) AS rn
        FROM rate_history
        WHERE unemployment_rate IS NOT NULL
    ) WHERE rn = 1
)
SELECT entity, year, unemployment_rate,
       lag(unemployment_rate) OVER (PARTITION BY entity ORDER BY year) AS prev_year_rate
FROM newest
