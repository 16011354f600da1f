-- The whole history, unchanged.
SELECT load_date, entity, code, year, unemployment_rate, created_at FROM rate_history
