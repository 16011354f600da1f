-- History rows that carry a rate.
SELECT load_date, entity, code, year, unemployment_rate, created_at FROM rate_history WHERE unemployment_rate IS NOT NULL
