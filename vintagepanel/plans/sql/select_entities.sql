-- Landed rows whose code is one of the ten smallest codes.
SELECT * FROM raw_extract
WHERE code IN (SELECT DISTINCT code FROM raw_extract WHERE code IS NOT NULL ORDER BY code LIMIT 10)
