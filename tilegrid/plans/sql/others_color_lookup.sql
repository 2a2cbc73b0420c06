-- Each chart's others color and where it comes from.
SELECT chart_id,
    CASE WHEN palette_source = '1' THEN 'option'
        WHEN color_set_id IS NOT NULL THEN 'set' ELSE 'unknown_set' END AS origin,
    nullif(CASE WHEN palette_source = '1' THEN c.others_color ELSE s.others_color END, '')
        AS others_color
FROM charts c LEFT JOIN color_sets s ON s.color_set_name = nullif(c.color_set_name, '')
