-- Per release: area-years delivered for the first time and their lag in months
-- from the end of the observed year, mean rounded half away from zero.
WITH firsts AS (
    SELECT entity, year, min(load_date) AS load_date FROM rate_history GROUP BY entity, year
),
lags AS (
    SELECT load_date, (year(load_date) - (year + 1)) * 12 + month(load_date) - 1 AS lag FROM firsts
)
SELECT load_date, count(*) AS first_deliveries,
       CAST(min(lag) AS INTEGER) AS min_lag_months, CAST(max(lag) AS INTEGER) AS max_lag_months,
       CAST(CAST(((2 * abs(sum(lag)) * 100 + count(*)) // (2 * count(*))) * sign(sum(lag)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(10,2)) AS avg_lag_months
FROM lags
GROUP BY load_date
