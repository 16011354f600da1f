-- Newest non-null version per (entity, year) among releases up to 2022-06-01.
WITH newest AS (
    SELECT entity, code, year, unemployment_rate, load_date AS source_load_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY load_date DESC) AS rn
        FROM rate_history
        WHERE unemployment_rate IS NOT NULL
          AND load_date <= DATE '2022-06-01'
    ) WHERE rn = 1
)
SELECT * FROM newest
