-- Each row with the count of its value in its chart.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
)
SELECT chart_id, id, value, count(*) OVER (PARTITION BY chart_id, value) AS value_count
FROM cleaned
