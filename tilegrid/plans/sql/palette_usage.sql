-- The charts and squares that each stored color paints.
WITH items AS (
    SELECT chart_id, id, nullif(value, '') AS value, nullif(url, '') AS url
    FROM chart_rows
    WHERE id > 0
    QUALIFY count(*) OVER (PARTITION BY chart_id, id) = 1
), ranked AS (
    SELECT chart_id, value, count(*) AS n_rows,
        CASE WHEN ranking = '1' THEN row_number() OVER (PARTITION BY chart_id ORDER BY min(id))
            ELSE row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST)
        END AS rank
    FROM items JOIN charts USING (chart_id)
    GROUP BY chart_id, ranking, value
), slots AS (
    SELECT *, row_number() OVER (PARTITION BY color_set_id ORDER BY color_id)::INT AS slot
    FROM colors JOIN color_sets USING (color_set_id)
), uses AS (
    SELECT color_set_name, rank, n_rows
    FROM ranked JOIN charts USING (chart_id)
    WHERE palette_source IS DISTINCT FROM '1' AND color_set_name <> ''
)
SELECT color_id, color_set_id, slot, count(n_rows) AS n_charts,
    coalesce(sum(n_rows), 0)::BIGINT AS n_tiles
FROM slots s
LEFT JOIN uses u ON u.color_set_name = s.color_set_name AND rank = slot AND hex_value <> ''
GROUP BY ALL
