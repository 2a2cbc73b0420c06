-- Each legend before and after the changes, with the slots that values keep or take.
WITH winners AS (
    SELECT chart_id, id, op, nullif(value, '') AS value, nullif(url, '') AS url, change_id
    FROM row_changes
    WHERE id > 0
    QUALIFY row_number() OVER (
        PARTITION BY chart_id, id ORDER BY changed_at DESC, change_id DESC) = 1
), old_rows AS (
    SELECT DISTINCT chart_id, id, nullif(value, '') AS value FROM chart_rows WHERE id > 0
), new_rows AS (
    SELECT * FROM old_rows ANTI JOIN winners USING (chart_id, id)
    UNION ALL
    SELECT chart_id, id, value FROM winners WHERE op <> 'D'
), old_ranks AS (
    SELECT chart_id, value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST) AS rank
    FROM old_rows
    GROUP BY chart_id, value
), new_ranks AS (
    SELECT chart_id, value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST) AS rank
    FROM new_rows
    GROUP BY chart_id, value
), paired AS (
    SELECT coalesce(o.chart_id, n.chart_id) AS chart_id, coalesce(o.value, n.value) AS value,
        o.rank::INT AS old_slot, n.rank::INT AS new_rank
    FROM (FROM old_ranks WHERE rank <= 7) o
    FULL JOIN (FROM new_ranks WHERE rank <= 7) n
        ON n.chart_id = o.chart_id AND n.value IS NOT DISTINCT FROM o.value
), free AS (
    SELECT *, row_number() OVER (PARTITION BY chart_id ORDER BY slot) AS turn
    FROM (SELECT DISTINCT chart_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS slot FROM paired)
    ANTI JOIN (SELECT chart_id, old_slot AS slot FROM paired WHERE new_rank IS NOT NULL)
        USING (chart_id, slot)
), newcomers AS (
    SELECT chart_id, new_rank, row_number() OVER (PARTITION BY chart_id ORDER BY new_rank) AS turn
    FROM paired
    WHERE old_slot IS NULL
)
SELECT paired.*, CASE WHEN new_rank IS NOT NULL THEN coalesce(old_slot, slot) END AS new_slot
FROM paired LEFT JOIN newcomers USING (chart_id, new_rank) LEFT JOIN free USING (chart_id, turn)
