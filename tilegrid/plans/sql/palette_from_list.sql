-- The numbered tokens of each color list.
WITH tokens AS (
    SELECT chart_id, generate_subscripts(palette, 1)::INT AS slot, unnest(palette) AS color
    FROM (SELECT chart_id, regexp_extract_all(color_list, '[^,]+') AS palette FROM charts)
)
SELECT *, strlen(color) > 7 AS too_long FROM tokens
