-- The distinct color lists, each with the first stored set that equals it.
WITH lists AS (
    SELECT chart_id, regexp_extract_all(
        translate(color_list, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^,]+') AS tokens
    FROM charts
    WHERE palette_source = '1'
), sets AS (
    SELECT color_set_id, list(coalesce(
        translate(hex_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '') ORDER BY color_id) AS tokens
    FROM colors JOIN color_sets USING (color_set_id)
    GROUP BY color_set_id
)
SELECT array_to_string(tokens, ',') AS palette, len(tokens)::INT AS n_colors,
    count(DISTINCT chart_id) AS n_charts, min(chart_id) AS first_chart_id,
    min(color_set_id) AS stored_set_id
FROM lists LEFT JOIN sets USING (tokens)
WHERE list_max([strlen(t) FOR t IN tokens]) <= 7
GROUP BY tokens
