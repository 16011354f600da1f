-- Keys repeated by the literal top view over every stored version.
SELECT entity, year, count(*) AS n
FROM (
    SELECT entity, year FROM rate_mart
    WHERE year = (SELECT max(year) FROM rate_mart)
    ORDER BY unemployment_rate DESC NULLS FIRST, entity
    LIMIT 50
)
GROUP BY entity, year
HAVING count(*) > 1
