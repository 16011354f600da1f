-- Years missing between consecutive observed years of each area's newest values.
WITH newest AS (
    SELECT entity, year
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY load_date DESC) AS rn
        FROM rate_history
        WHERE unemployment_rate IS NOT NULL
    ) WHERE rn = 1
),
steps AS (
    SELECT entity, year, lag(year) OVER (PARTITION BY entity ORDER BY year) AS previous_year FROM newest
)
SELECT entity, CAST(g.missing AS INTEGER) AS year, previous_year, year AS next_year
FROM steps, LATERAL (SELECT unnest(generate_series(previous_year + 1, year - 1)) AS missing) g
WHERE year - previous_year > 1
