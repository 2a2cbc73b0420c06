-- Each chart's typed settings, and the options that would stop it.
WITH sized AS (
    SELECT *,
        CASE WHEN coalesce(square_size, '') = '' THEN 20
            WHEN square_size SIMILAR TO '0*[1-9][0-9]{0,3}' THEN square_size::INT END AS s,
        CASE WHEN coalesce(per_column, '') = '' THEN 20
            WHEN per_column SIMILAR TO '0*[1-9][0-9]{0,3}' THEN per_column::INT END AS n
    FROM charts
)
SELECT chart_id,
    CASE WHEN palette_source = '1' THEN 'list' ELSE 'catalog' END AS palette_mode,
    CASE WHEN ranking = '1' THEN 'first' ELSE 'frequent' END AS rank_mode,
    s AS square_px, n AS column_squares,
    coalesce(nullif(others_label, ''), 'Other values') AS label,
    concat_ws(',',
        CASE WHEN s IS NULL THEN 'square_size' END,
        CASE WHEN n IS NULL THEN 'per_column' END,
        CASE WHEN palette_mode = 'list'
            AND list_max([strlen(t) FOR t IN string_split(color_list, ',')]) > 7
            THEN 'color_list' END,
        CASE WHEN palette_mode = 'list' AND strlen(sized.others_color) > 7 THEN 'others_color' END,
        CASE WHEN palette_mode = 'catalog' AND color_set_id IS NULL THEN 'color_set_name' END
    ) AS problems
FROM sized LEFT JOIN color_sets ON color_sets.color_set_name = nullif(sized.color_set_name, '')
