-- History rows of the last five years counted back from the maximum year.
SELECT load_date, entity, code, year, unemployment_rate, created_at FROM rate_history
WHERE year >= (SELECT max(year) - 5 FROM rate_history)
