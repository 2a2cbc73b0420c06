-- Each chart's rows, renumbered so that the rows of a value lie together.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), ranked AS (
    SELECT chart_id, value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST) AS rank
    FROM cleaned
    GROUP BY chart_id, value
), numbered AS (
    SELECT c.*, rank,
        row_number() OVER (PARTITION BY c.chart_id ORDER BY rank, id NULLS LAST) AS new_id
    FROM cleaned c JOIN ranked r ON r.chart_id = c.chart_id AND r.value IS NOT DISTINCT FROM c.value
)
SELECT chart_id, new_id, id AS old_id, value, rank, rank > 19 AS is_other,
    ((new_id - 1) // 15 * 22 + 2)::BIGINT AS x, ((new_id - 1) % 15 * 22 + 24)::BIGINT AS y
FROM numbered
