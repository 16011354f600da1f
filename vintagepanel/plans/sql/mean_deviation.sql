-- Newest versions with rate minus the exact yearly mean, 2 decimals.
WITH newest AS (
    SELECT entity, code, year, unemployment_rate, load_date AS source_load_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY load_date DESC) AS rn
        FROM rate_history
        WHERE unemployment_rate IS NOT NULL
    ) WHERE rn = 1
),
stats AS (
    SELECT n.*,
           lag(unemployment_rate) OVER (PARTITION BY entity ORDER BY year) AS prev,
           CAST(unemployment_rate * 1000000 AS HUGEINT) AS micro,
           sum(CAST(unemployment_rate * 1000000 AS HUGEINT)) OVER (PARTITION BY year) AS year_micro,
           count(*) OVER (PARTITION BY year) AS year_n,
           rank() OVER (PARTITION BY year ORDER BY unemployment_rate DESC) AS rank_desc,
           rank() OVER (PARTITION BY year ORDER BY unemployment_rate) - 1 AS lower
    FROM newest n
)
SELECT entity, year, unemployment_rate, CAST(CAST(((2 * abs(micro * year_n - year_micro) + year_n * 10000) // (2 * year_n * 10000)) * sign(micro * year_n - year_micro) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS diff_from_global_avg FROM stats
