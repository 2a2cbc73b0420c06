-- A tick for each row that completes a fifth column.
WITH sized AS (
    SELECT *,
        CASE WHEN coalesce(square_size, '') = '' THEN 20
            WHEN square_size SIMILAR TO '0*[1-9][0-9]{0,3}' THEN square_size::INT END AS s,
        CASE WHEN coalesce(per_column, '') = '' THEN 20
            WHEN per_column SIMILAR TO '0*[1-9][0-9]{0,3}' THEN per_column::INT END AS n
    FROM charts
)
SELECT chart_id, id, try_cast(((id - 1) // n)::HUGEINT * (s + 2) + 2 AS BIGINT) AS x,
    20::BIGINT AS y, id // n AS tick
FROM chart_rows JOIN sized USING (chart_id)
WHERE id > 0 AND s IS NOT NULL AND id % (5 * n) = 0
