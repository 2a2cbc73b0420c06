-- The color inserts, with the next free keys on those that have none.
WITH keys AS (
    SELECT color_set_id AS key FROM color_sets
    UNION ALL SELECT color_id FROM colors
    UNION ALL SELECT color_id FROM color_inserts
)
SELECT insert_id,
    coalesce(i.color_id, (SELECT coalesce(max(key), 0) FROM keys)
        + count(*) FILTER (i.color_id IS NULL) OVER (ORDER BY insert_id)) AS color_id,
    hex_value, color_set_id, i.color_id IS NULL AS is_generated
FROM color_inserts i
