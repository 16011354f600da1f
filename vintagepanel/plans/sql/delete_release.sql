-- The history without release 2024-12-01.
SELECT load_date, entity, code, year, unemployment_rate, created_at FROM rate_history
WHERE load_date <> DATE '2024-12-01'
