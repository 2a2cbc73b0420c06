-- The canvas of each chart, from its number of rows.
WITH sized AS (
    SELECT *,
        CASE WHEN coalesce(square_size, '') = '' THEN 20
            WHEN square_size SIMILAR TO '0*[1-9][0-9]{0,3}' THEN square_size::INT END AS s,
        CASE WHEN coalesce(per_column, '') = '' THEN 20
            WHEN per_column SIMILAR TO '0*[1-9][0-9]{0,3}' THEN per_column::INT END AS n
    FROM charts
)
SELECT chart_id, count(*) AS n_items, ceil(count(*) / n)::BIGINT * (s + 2) + 2 AS width,
    ((n + 2) * s + 24)::BIGINT AS height
FROM chart_rows JOIN sized USING (chart_id)
WHERE s IS NOT NULL AND n IS NOT NULL
GROUP BY chart_id, s, n
