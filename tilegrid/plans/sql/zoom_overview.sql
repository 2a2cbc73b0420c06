-- The commonest value of each run of 15, 225 and 3375 ids.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), counts AS (
    SELECT chart_id, zoom, (id - 1) // [15, 225, 3375][zoom] + 1 AS cell, value, count(*) AS n
    FROM (SELECT *, unnest([1, 2, 3]) AS zoom FROM cleaned WHERE id > 0)
    GROUP BY ALL
)
SELECT chart_id, zoom, cell, (sum(n) OVER same)::BIGINT AS n_rows, count(*) OVER same AS n_values,
    value AS top_value, n AS top_count
FROM counts
WINDOW same AS (PARTITION BY chart_id, zoom, cell)
QUALIFY row_number() OVER (same ORDER BY n DESC, value NULLS LAST) = 1
