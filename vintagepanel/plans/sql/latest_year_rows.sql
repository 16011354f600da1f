-- History rows of the table-wide latest year.
SELECT load_date, entity, code, year, unemployment_rate, created_at FROM rate_history
WHERE year = (SELECT max(year) FROM rate_history)
