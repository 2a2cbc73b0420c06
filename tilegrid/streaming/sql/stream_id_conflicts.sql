-- The squares that two different rows claim, and the days on which the first two came.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), claims AS (
    SELECT chart_id, id, value, url, min(loaded_at)::DATE AS day
    FROM cleaned
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT chart_id, id, min(day) AS first_day, list(day ORDER BY day)[2] AS conflict_day
FROM claims
GROUP BY chart_id, id
HAVING count(*) > 1
