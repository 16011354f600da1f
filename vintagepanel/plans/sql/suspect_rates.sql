-- Rates that are impossible, or far from the median of the possible ones around them.
WITH known AS (
    SELECT load_date, entity, year, unemployment_rate AS rate FROM rate_history WHERE unemployment_rate IS NOT NULL
),
expected AS (
    SELECT k.entity, k.year, median(CAST(o.rate AS DOUBLE)) AS expected_rate
    FROM (SELECT DISTINCT entity, year FROM known) k
    LEFT JOIN known o ON o.entity = k.entity AND o.year BETWEEN k.year - 1 AND k.year + 1 AND o.rate BETWEEN 0 AND 100
    GROUP BY k.entity, k.year
),
judged AS (
    SELECT known.*, expected_rate,
           CASE WHEN rate < 0 OR rate > 100 THEN 'impossible'
                WHEN rate > 3 * expected_rate OR rate < expected_rate / 3 THEN 'out_of_line' END AS reason,
           load_date = max(load_date) OVER (PARTITION BY entity, year) AS shown
    FROM known JOIN expected USING (entity, year)
),
sound AS (
    SELECT entity, year, arg_max(rate, load_date) AS sound_rate FROM judged WHERE reason IS NULL GROUP BY entity, year
)
SELECT load_date, entity, year, rate AS unemployment_rate, reason, expected_rate, shown, sound_rate
FROM judged LEFT JOIN sound USING (entity, year)
WHERE reason IS NOT NULL
