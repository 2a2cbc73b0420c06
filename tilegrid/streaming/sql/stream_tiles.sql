-- Each distinct row of a drawable chart, placed once.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), sized AS (
    SELECT *,
        CASE WHEN coalesce(square_size, '') = '' THEN 20
            WHEN square_size SIMILAR TO '0*[1-9][0-9]{0,3}' THEN square_size::INT END AS s,
        CASE WHEN coalesce(per_column, '') = '' THEN 20
            WHEN per_column SIMILAR TO '0*[1-9][0-9]{0,3}' THEN per_column::INT END AS n
    FROM charts
)
SELECT DISTINCT chart_id, id, value, url,
    try_cast(((id - 1) // n)::HUGEINT * (s + 2) + 2 AS BIGINT) AS x,
    (id - 1) % n * (s + 2) + 24 AS y
FROM cleaned JOIN sized USING (chart_id)
WHERE id > 0 AND s IS NOT NULL AND n IS NOT NULL
