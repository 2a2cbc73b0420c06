-- Each chart's rows numbered in the order of their loads.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY chart_id ORDER BY loaded_at, id NULLS LAST, value NULLS LAST) AS new_id
    FROM cleaned
)
SELECT chart_id, new_id, id AS old_id, value,
    ((new_id - 1) // 15 * 22 + 2)::BIGINT AS x, ((new_id - 1) % 15 * 22 + 24)::BIGINT AS y
FROM numbered
