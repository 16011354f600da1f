-- Per release after the first: how many values were new, revised, unchanged, withdrawn or empty.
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
    )
)
SELECT load_date, count(*) AS rows,
       count(*) FILTER (WHERE status = 'new') AS new_count,
       count(*) FILTER (WHERE status = 'revised') AS revised_count,
       count(*) FILTER (WHERE status = 'unchanged') AS unchanged_count,
       count(*) FILTER (WHERE status = 'withdrawn') AS withdrawn_count,
       count(*) FILTER (WHERE status = 'empty') AS empty_count,
       max(abs(delta)) AS max_abs_delta
FROM classified
WHERE load_date > (SELECT min(load_date) FROM rate_history)
GROUP BY load_date
