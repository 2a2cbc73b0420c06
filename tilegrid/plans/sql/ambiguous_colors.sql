-- The pairs of legend entries whose colors are equal or close.
WITH listed AS (
    SELECT *, list_filter(string_split(coalesce(color_list, ''), ','), lambda t: t <> '') AS palette
    FROM charts
    WHERE chart_id IN (SELECT chart_id FROM chart_rows)
), counted AS (
    SELECT chart_id, count(DISTINCT coalesce(value, '')) AS n_values FROM chart_rows GROUP BY ALL
), shown AS (
    SELECT chart_id, palette[:n_values] AS used, len(palette) AS k, others_color
    FROM listed JOIN counted USING (chart_id)
    WHERE palette_source = '1'
), entries AS (
    SELECT chart_id, generate_subscripts(used, 1) AS position, unnest(used) AS color FROM shown
    UNION ALL
    SELECT chart_id, k + 1, others_color FROM shown
), points AS (
    SELECT *, [try_cast('0x' || substr(color, i, 2) AS INT) FOR i IN [2, 4, 6]] AS rgb
    FROM entries
    WHERE color SIMILAR TO '#[0-9A-Fa-f]{6}'
)
SELECT chart_id, a.position::INT AS position_a, b.position::INT AS position_b,
    a.color AS color_a, b.color AS color_b,
    list_sum([(a.rgb[i] - b.rgb[i]) * (a.rgb[i] - b.rgb[i]) FOR i IN [1, 2, 3]])::INT AS distance
FROM points a JOIN points b USING (chart_id)
WHERE a.position < b.position AND distance <= 900
