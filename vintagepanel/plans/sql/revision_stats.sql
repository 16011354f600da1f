-- Per observation: versions, NULL versions, distinct values, first and last release and value, spread.
SELECT entity, year, count(*) AS versions,
       count(*) FILTER (WHERE unemployment_rate IS NULL) AS null_versions,
       count(DISTINCT unemployment_rate) AS distinct_values,
       min(load_date) AS first_load, max(load_date) AS last_load,
       arg_min(unemployment_rate, load_date) FILTER (WHERE unemployment_rate IS NOT NULL) AS first_rate,
       arg_max(unemployment_rate, load_date) FILTER (WHERE unemployment_rate IS NOT NULL) AS last_rate,
       max(unemployment_rate) - min(unemployment_rate) AS spread
FROM rate_history
GROUP BY entity, year
