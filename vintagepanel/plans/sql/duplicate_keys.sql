-- Keys (release, entity, year) occurring more than once among rows with a year.
SELECT load_date, entity, year, count(*) AS n
FROM raw_extract
WHERE year IS NOT NULL
GROUP BY load_date, entity, year
HAVING count(*) > 1
