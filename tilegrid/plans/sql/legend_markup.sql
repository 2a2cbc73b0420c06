-- The unescaped swatch and caption of each legend entry.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), ranked AS (
    SELECT chart_id, value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST) AS rank
    FROM cleaned
    GROUP BY chart_id, value
), listed AS (
    SELECT *, list_filter(string_split(coalesce(color_list, ''), ','), lambda t: t <> '') AS palette
    FROM charts
    WHERE chart_id IN (SELECT chart_id FROM chart_rows)
), entries AS (
    SELECT chart_id, rank AS position, rank, coalesce(value, '') AS label, palette[rank] AS color
    FROM ranked JOIN listed USING (chart_id)
    WHERE rank <= len(palette)
    UNION ALL
    SELECT chart_id, len(palette) + 1, 0, coalesce(nullif(others_label, ''), 'Other values'),
        coalesce(others_color, '')
    FROM listed
), sized AS (
    SELECT *,
        CASE WHEN coalesce(square_size, '') = '' THEN 20
            WHEN square_size SIMILAR TO '0*[1-9][0-9]{0,3}' THEN square_size::INT END AS s,
        CASE WHEN coalesce(per_column, '') = '' THEN 20
            WHEN per_column SIMILAR TO '0*[1-9][0-9]{0,3}' THEN per_column::INT END AS n
    FROM charts
)
SELECT chart_id, position::INT AS position, printf(
    '<div style="display: inline-block; margin: 5px;"><div style=" width: %dpx; height: %dpx; background-color: %s; margin: 5px; display: inline-block; vertical-align: middle;"></div><p style="display: inline-block; margin: 5px; vertical-align: middle;">%s</p></div>',
    s, s, color, label) AS markup
FROM entries JOIN sized USING (chart_id)
WHERE s IS NOT NULL
