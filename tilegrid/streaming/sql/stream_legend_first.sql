-- The values with each chart's 19 smallest first ids.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
)
SELECT chart_id, value,
    dense_rank() OVER (PARTITION BY chart_id ORDER BY min(id))::INT AS position, min(id) AS first_id
FROM cleaned
WHERE id > 0
GROUP BY chart_id, value
QUALIFY position <= 19
