-- The cell and pixel box of each row with a positive id.
WITH sized AS (
    SELECT *,
        CASE WHEN coalesce(square_size, '') = '' THEN 20
            WHEN square_size SIMILAR TO '0*[1-9][0-9]{0,3}' THEN square_size::INT END AS s,
        CASE WHEN coalesce(per_column, '') = '' THEN 20
            WHEN per_column SIMILAR TO '0*[1-9][0-9]{0,3}' THEN per_column::INT END AS n
    FROM charts
)
SELECT chart_id, id, (id - 1) // n AS grid_col, (id - 1) % n AS grid_row,
    try_cast(((id - 1) // n)::HUGEINT * (s + 2) + 2 AS BIGINT) AS x,
    (id - 1) % n * (s + 2) + 24 AS y, s AS width, s AS height
FROM chart_rows JOIN sized USING (chart_id)
WHERE id > 0 AND s IS NOT NULL AND n IS NOT NULL
