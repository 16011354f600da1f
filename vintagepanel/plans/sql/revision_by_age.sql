-- Per age of a delivery (earlier releases that delivered the same area-year), how the
-- delivered values compare with what was known before; mean of revised changes exact.
WITH aged AS (
    SELECT load_date, entity, year, unemployment_rate,
           last_value(unemployment_rate IGNORE NULLS) OVER (
               PARTITION BY entity, year ORDER BY load_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_rate,
           row_number() OVER (PARTITION BY entity, year ORDER BY load_date) - 1 AS age
    FROM rate_history
),
classified AS (
    SELECT age,
           CASE WHEN unemployment_rate IS NULL AND old_rate IS NULL THEN 'empty'
                WHEN unemployment_rate IS NULL THEN 'withdrawn'
                WHEN old_rate IS NULL THEN 'new'
                WHEN unemployment_rate = old_rate THEN 'unchanged'
                ELSE 'revised' END AS status,
           abs(unemployment_rate - old_rate) AS change
    FROM aged
    WHERE age >= 1
),
per_age AS (
    SELECT age, count(*) AS deliveries,
           count(*) FILTER (WHERE status = 'revised') AS revised_count,
           count(*) FILTER (WHERE status = 'unchanged') AS unchanged_count,
           count(*) FILTER (WHERE status = 'withdrawn') AS withdrawn_count,
           count(*) FILTER (WHERE status = 'new') AS new_count,
           count(*) FILTER (WHERE status = 'empty') AS empty_count,
           max(change) FILTER (WHERE status = 'revised') AS max_abs_revision,
           sum(CAST(change * 1000000 AS HUGEINT)) FILTER (WHERE status = 'revised') AS revision_micro
    FROM classified
    GROUP BY age
)
SELECT CAST(age AS INTEGER) AS age, deliveries, revised_count, unchanged_count, withdrawn_count, new_count,
       empty_count, max_abs_revision,
       CASE WHEN revised_count > 0 THEN
           CAST(CAST(((2 * abs(revision_micro) + revised_count) // (2 * revised_count)) * sign(revision_micro)
                AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(11,6)) END AS mean_abs_revision
FROM per_age
