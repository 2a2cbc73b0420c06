-- The rank and color of every value, by its chart's own ranking and palette.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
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
    SELECT chart_id, value,
        CASE WHEN ranking = '1'
            THEN dense_rank() OVER (PARTITION BY chart_id ORDER BY min(id) NULLS LAST)
            ELSE dense_rank() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST)
        END AS rank
    FROM cleaned JOIN charts USING (chart_id)
    GROUP BY chart_id, ranking, value
)
SELECT chart_id, value, rank,
    CASE WHEN palette_source = '1' THEN listed.palette[rank] ELSE sets.palette[rank] END AS color
FROM ranked JOIN listed USING (chart_id) LEFT JOIN sets USING (color_set_name)
