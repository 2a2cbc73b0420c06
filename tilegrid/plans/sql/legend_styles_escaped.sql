-- The safe class, caption and fill rule of each legend entry.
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
), named AS (
    SELECT chart_id, rank::INT AS rank, 'c' || rank || '_' || hex(chart_id::VARCHAR) AS css_class,
        replace(replace(replace(replace(replace(
            label, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
            AS caption,
        coalesce(nullif(color, ''), '#000000') AS fill
    FROM entries
)
SELECT chart_id, rank, css_class, caption,
    CASE WHEN fill SIMILAR TO '[A-Za-z]+|#([0-9A-Fa-f]{3}){1,2}' THEN printf(
        '<style type="text/css"><![CDATA[ .%s { fill: %s; } ]]></style>', css_class, fill)
    END AS markup
FROM named
