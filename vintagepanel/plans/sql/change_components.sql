-- Yearly changes of member areas: the world's mean, the aggregate's difference from it, the rest.
WITH latest AS (
    SELECT entity, year, arg_max(unemployment_rate, load_date) AS rate
    FROM rate_history WHERE unemployment_rate IS NOT NULL GROUP BY entity, year
),
changes AS (
    SELECT a.entity, a.year, a.rate - b.rate AS change
    FROM latest a JOIN latest b ON b.entity = a.entity AND b.year = a.year - 1
),
world AS (SELECT year, CAST(sum(change) * 1000000 AS DOUBLE) / count(*) / 1000000 AS world_part FROM changes GROUP BY year),
covered AS (
    SELECT DISTINCT aggregate_entity, member_entity, year, change
    FROM area_members JOIN changes ON entity = member_entity
     AND year >= from_year AND (to_year IS NULL OR year <= to_year)
),
region AS (
    SELECT aggregate_entity, year, CAST(sum(change) * 1000000 AS DOUBLE) / count(*) / 1000000 AS region_mean FROM covered GROUP BY aggregate_entity, year
)
SELECT aggregate_entity, member_entity, year, CAST(change AS DECIMAL(11,6)) AS change, world_part,
       region_mean - world_part AS region_part, CAST(change AS DOUBLE) - region_mean AS own_part
FROM covered JOIN region USING (aggregate_entity, year) JOIN world USING (year)
