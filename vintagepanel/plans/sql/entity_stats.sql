-- Per entity of release 2024-12-01: rows, year range, exact mean.
SELECT entity, count(*) AS years_count, min(year) AS min_year, max(year) AS max_year,
       CASE WHEN count(unemployment_rate) > 0 THEN CAST(CAST(((2 * abs(sum(CAST(unemployment_rate * 1000000 AS HUGEINT))) + count(unemployment_rate) * 10000) // (2 * count(unemployment_rate) * 10000)) * sign(sum(CAST(unemployment_rate * 1000000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_rate
FROM rate_history
WHERE load_date = DATE '2024-12-01'
GROUP BY entity
ORDER BY entity
