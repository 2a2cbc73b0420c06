-- The charts with squares beyond the canvas or rows without a place.
WITH sized AS (
    SELECT *,
        CASE WHEN coalesce(square_size, '') = '' THEN 20
            WHEN square_size SIMILAR TO '0*[1-9][0-9]{0,3}' THEN square_size::INT END AS s,
        CASE WHEN coalesce(per_column, '') = '' THEN 20
            WHEN per_column SIMILAR TO '0*[1-9][0-9]{0,3}' THEN per_column::INT END AS n
    FROM charts
), counted AS (
    SELECT chart_id, CASE WHEN id > 0 THEN id::HUGEINT END AS id, s, n,
        count(*) OVER (PARTITION BY chart_id) AS n_rows
    FROM chart_rows JOIN sized USING (chart_id)
    WHERE s IS NOT NULL AND n IS NOT NULL
), tested AS (
    SELECT *,
        (id - 1) // n * (s + 2) + 2 + s > ceil(n_rows / n)::BIGINT * (s + 2) + 2 AS past_right,
        (id - 1) % n * (s + 2) + 24 + s > (n + 2) * s + 24 AS past_bottom
    FROM counted
)
SELECT chart_id, n_rows, count(*) FILTER (past_right) AS n_right,
    count(*) FILTER (past_bottom) AS n_below,
    count(*) FILTER (past_right OR past_bottom) AS n_clipped,
    count(*) FILTER (id IS NULL) AS n_unplaced
FROM tested
GROUP BY chart_id, n_rows
HAVING n_clipped > 0 OR n_unplaced > 0
