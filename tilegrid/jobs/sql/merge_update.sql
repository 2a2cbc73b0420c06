-- The chart rows after the updates that have their square to themselves.
WITH updates AS (
    SELECT DISTINCT ON (chart_id, id) *,
        count(DISTINCT change_id) OVER (PARTITION BY chart_id, id) AS n
    FROM row_changes
    WHERE op = 'U'
)
SELECT chart_id, id, CASE WHEN n = 1 THEN u.value ELSE t.value END AS value,
    CASE WHEN n = 1 THEN u.url ELSE t.url END AS url,
    CASE WHEN n = 1 THEN 'updated' WHEN n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS outcome
FROM chart_rows t LEFT JOIN updates u USING (chart_id, id)
