-- Observations first delivered after their entity's first release.
WITH firsts AS (
    SELECT entity, year, min(load_date) AS first_load FROM rate_history GROUP BY entity, year
),
ent AS (
    SELECT entity, min(load_date) AS entity_first_load FROM rate_history GROUP BY entity
)
SELECT f.entity, f.year, f.first_load, e.entity_first_load,
       EXISTS (SELECT 1 FROM rate_history h
               WHERE h.entity = f.entity AND h.year > f.year AND h.load_date < f.first_load) AS later_years
FROM firsts f JOIN ent e ON f.entity = e.entity
WHERE f.first_load > e.entity_first_load
