-- Each row with its value's count and frequency rank in the whole table.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), counted AS (
    SELECT chart_id, id, value, count(*) OVER (PARTITION BY value) AS value_count FROM cleaned
)
SELECT *, dense_rank() OVER (ORDER BY value_count DESC, value NULLS LAST) AS rank
FROM counted
