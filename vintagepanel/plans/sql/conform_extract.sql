-- Landed rows with the five loading columns under the history names.
SELECT load_date, entity, code, year, unemployment_total_pct AS unemployment_rate FROM raw_extract
