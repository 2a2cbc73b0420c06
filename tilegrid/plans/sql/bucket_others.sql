-- Each row of a known chart with its label and class, when five values are colored.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), ranked AS (
    SELECT chart_id, value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST) AS rank
    FROM cleaned
    GROUP BY chart_id, value
)
SELECT c.chart_id, id, c.value, rank > 5 OR id IS NULL AS is_other,
    CASE WHEN is_other THEN coalesce(nullif(others_label, ''), 'Other values') ELSE c.value END
        AS label,
    concat(label, '_', c.chart_id) AS css_class
FROM cleaned c
JOIN charts USING (chart_id)
JOIN ranked r ON r.chart_id = c.chart_id AND r.value IS NOT DISTINCT FROM c.value
