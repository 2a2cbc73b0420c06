-- The runs of missing ids in each chart.
WITH gaps AS (
    SELECT chart_id, lag(id, 1, 0) OVER (PARTITION BY chart_id ORDER BY id) AS previous, id
    FROM chart_rows
    WHERE id > 0
)
SELECT chart_id, previous + 1 AS first_missing, id - 1 AS last_missing,
    id - 1 - previous AS n_missing, previous // 15 AS grid_col, previous % 15 AS grid_row
FROM gaps
WHERE id - previous > 1
