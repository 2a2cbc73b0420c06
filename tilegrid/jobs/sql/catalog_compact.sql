-- What becomes of each stored set when unused sets are dropped and those that look alike merged.
WITH looks AS (
    SELECT s.color_set_id, color_set_name IS NOT DISTINCT FROM 'default set' AS is_default,
        [
            translate(coalesce(color, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR color IN list_prepend(others_color, (
                SELECT list(hex_value ORDER BY color_id)
                FROM colors c WHERE c.color_set_id = s.color_set_id
            ))
        ] AS look,
        (
            SELECT count(*) FROM charts c
            WHERE c.color_set_name = nullif(s.color_set_name, '')
                AND palette_source IS DISTINCT FROM '1'
        ) AS n_before
    FROM color_sets s
), needed AS (
    SELECT color_set_id, sum(n_before) OVER (PARTITION BY look)::BIGINT AS total,
        first_value(color_set_id) OVER (PARTITION BY look ORDER BY NOT is_default, color_set_id)
            AS kept_id
    FROM looks
    WHERE is_default OR n_before > 0
)
SELECT color_set_id,
    CASE WHEN kept_id IS NULL THEN 'dropped' WHEN kept_id = color_set_id THEN 'kept'
        ELSE 'merged' END AS action,
    kept_id, n_before, CASE WHEN kept_id = color_set_id THEN total ELSE 0 END AS n_after
FROM looks LEFT JOIN needed USING (color_set_id)
