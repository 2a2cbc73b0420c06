-- The distinct chart rows after the last change to each square.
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
)
SELECT *, NULL::BIGINT AS change_id FROM old_rows ANTI JOIN winners USING (chart_id, id)
UNION ALL
SELECT chart_id, id, value, url, change_id FROM winners WHERE op <> 'D'
