-- Release 2024-12-01 against the newest non-null values of earlier releases.
WITH classified AS (
    SELECT load_date, entity, year, old_rate, unemployment_rate AS new_rate,
           CASE WHEN unemployment_rate IS NULL AND old_rate IS NULL THEN 'empty'
                WHEN unemployment_rate IS NULL THEN 'withdrawn'
                WHEN old_rate IS NULL THEN 'new'
                WHEN unemployment_rate = old_rate THEN 'unchanged'
                ELSE 'revised' END AS status,
           unemployment_rate - old_rate AS delta
    FROM (
        SELECT *, last_value(unemployment_rate IGNORE NULLS) OVER (
                   PARTITION BY entity, year ORDER BY load_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_rate
        FROM rate_history
        WHERE load_date <= DATE '2024-12-01'
    )
)
SELECT entity, year, old_rate, new_rate, status, delta
FROM classified
WHERE load_date = DATE '2024-12-01'
