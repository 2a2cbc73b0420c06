-- What the changes add to and remove from each chart.
WITH winners AS (
    SELECT chart_id, id, op, nullif(value, '') AS value, nullif(url, '') AS url, change_id
    FROM row_changes
    WHERE id > 0
    QUALIFY row_number() OVER (
        PARTITION BY chart_id, id ORDER BY changed_at DESC, change_id DESC) = 1
), old_rows AS (
    SELECT DISTINCT chart_id, id, nullif(value, '') AS value, nullif(url, '') AS url
    FROM chart_rows
    WHERE id > 0
), new_rows AS (
    SELECT * FROM old_rows ANTI JOIN winners USING (chart_id, id)
    UNION ALL
    SELECT chart_id, id, value, url FROM winners WHERE op <> 'D'
), tallies AS (
    SELECT chart_id, 'before' AS kind FROM old_rows
    UNION ALL SELECT chart_id, 'after' FROM new_rows
    UNION ALL SELECT chart_id, 'added' FROM (FROM new_rows EXCEPT FROM old_rows)
    UNION ALL SELECT chart_id, 'removed' FROM (FROM old_rows EXCEPT FROM new_rows)
    UNION ALL SELECT chart_id, 'changed' FROM winners
)
SELECT chart_id, count(*) FILTER (kind = 'before') AS n_before,
    count(*) FILTER (kind = 'after') AS n_after, count(*) FILTER (kind = 'added') AS n_added,
    count(*) FILTER (kind = 'removed') AS n_removed,
    CASE WHEN n_added + n_removed = 0 THEN 'kept' WHEN n_before = 0 THEN 'created'
        WHEN n_after = 0 THEN 'emptied' ELSE 'redrawn' END AS outcome
FROM tallies
GROUP BY chart_id
