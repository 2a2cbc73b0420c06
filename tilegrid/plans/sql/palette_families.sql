-- Stored sets grouped by chains of three-fifths overlap.
WITH RECURSIVE members AS (
    SELECT DISTINCT color_set_id,
        translate(hex_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS color
    FROM colors JOIN color_sets USING (color_set_id)
    WHERE hex_value <> ''
), sizes AS (
    SELECT color_set_id, count(color)::INT AS n_colors
    FROM color_sets LEFT JOIN members USING (color_set_id)
    GROUP BY color_set_id
), sized AS (
    SELECT * FROM members JOIN sizes USING (color_set_id)
), links AS (
    SELECT a.color_set_id AS source, b.color_set_id AS target
    FROM sized a JOIN sized b USING (color)
    GROUP BY source, target, a.n_colors, b.n_colors
    HAVING 5 * count(*) >= 3 * (a.n_colors + b.n_colors - count(*))
), reach AS (
    SELECT color_set_id, color_set_id AS relative FROM color_sets
    UNION
    SELECT color_set_id, target FROM reach JOIN links ON source = relative
)
SELECT color_set_id, n_colors, min(relative) AS family_id, count(*) AS family_size
FROM reach JOIN sizes USING (color_set_id)
GROUP BY ALL
