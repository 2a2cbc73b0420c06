-- Each chart's colored values, and one entry for the others.
WITH items AS (
    SELECT chart_id, id, nullif(value, '') AS value, nullif(url, '') AS url
    FROM chart_rows
    WHERE id > 0
    QUALIFY count(*) OVER (PARTITION BY chart_id, id) = 1
), sets AS (
    SELECT s.*, coalesce((
        SELECT list(nullif(hex_value, '') ORDER BY color_id)
        FROM colors c WHERE c.color_set_id = s.color_set_id
    ), []) AS palette
    FROM color_sets s
    WHERE color_set_name <> ''
), listed AS (
    SELECT *, list_filter(string_split(coalesce(color_list, ''), ','), lambda t: t <> '') AS palette
    FROM charts
    WHERE chart_id IN (SELECT chart_id FROM chart_rows)
), ranked AS (
    SELECT chart_id, value, count(*) AS n_rows,
        CASE WHEN ranking = '1' THEN row_number() OVER (PARTITION BY chart_id ORDER BY min(id))
            ELSE row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST)
        END AS rank
    FROM items JOIN charts USING (chart_id)
    GROUP BY chart_id, ranking, value
), styles AS (
    SELECT chart_id, others_label,
        CASE WHEN palette_source = '1' THEN listed.palette ELSE sets.palette END AS palette,
        CASE WHEN palette_source = '1' THEN listed.others_color ELSE sets.others_color END
            AS others_color
    FROM listed LEFT JOIN sets USING (color_set_name)
    WHERE palette_source = '1' OR color_set_id IS NOT NULL
)
SELECT chart_id, rank::INT AS position, value AS label, palette[rank] AS color,
    false AS is_other, n_rows AS n_items
FROM ranked JOIN styles USING (chart_id)
WHERE palette[rank] IS NOT NULL
UNION ALL
SELECT chart_id, len(palette)::INT + 1, coalesce(nullif(others_label, ''), 'Other values'),
    nullif(others_color, ''), true, coalesce(sum(n_rows) FILTER (palette[rank] IS NULL), 0)::BIGINT
FROM ranked JOIN styles USING (chart_id)
GROUP BY ALL
