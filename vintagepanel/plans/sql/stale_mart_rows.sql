-- Stored mart rows that no longer hold the newest version of their observation.
WITH newest AS (
    SELECT entity, code, year, unemployment_rate, load_date AS source_load_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY load_date DESC) AS rn
        FROM rate_history
        WHERE unemployment_rate IS NOT NULL
    ) WHERE rn = 1
)
SELECT m.*, CASE WHEN n.source_load_date IS NULL THEN 'no_version' ELSE 'superseded' END AS reason
FROM rate_mart m LEFT JOIN newest n ON m.entity = n.entity AND m.year = n.year
WHERE n.source_load_date IS NULL OR n.source_load_date <> m.source_load_date
