-- History rows of release 2020-01-01.
SELECT load_date, entity, code, year, unemployment_rate, created_at FROM rate_history
WHERE load_date = DATE '2020-01-01'
