-- Each row with its value's smallest id and the dense rank of that id in the chart.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), firsts AS (
    SELECT chart_id, id, value, min(id) OVER (PARTITION BY chart_id, value) AS first_id FROM cleaned
)
SELECT *, dense_rank() OVER (PARTITION BY chart_id ORDER BY first_id NULLS LAST) AS rank
FROM firsts
