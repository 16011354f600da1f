-- Per release of the history: rows, areas, years, NULL rates, exact mean.
SELECT load_date, count(*) AS total_rows, count(DISTINCT entity) AS countries,
       min(year) AS min_year, max(year) AS max_year,
       count(*) FILTER (WHERE unemployment_rate IS NULL) AS null_rates,
       CASE WHEN count(unemployment_rate) > 0 THEN CAST(CAST(((2 * abs(sum(CAST(unemployment_rate * 1000000 AS HUGEINT))) + count(unemployment_rate) * 10000) // (2 * count(unemployment_rate) * 10000)) * sign(sum(CAST(unemployment_rate * 1000000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_rate
FROM rate_history
GROUP BY load_date
