-- The rows of each chart whose text is unsafe to print unescaped, by issue.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), issues AS (
    SELECT chart_id, id, unnest([
        CASE WHEN regexp_matches(value, '[<>&]') THEN 'value_markup' END,
        CASE WHEN value NOT SIMILAR TO '[A-Za-z_][A-Za-z0-9_-]*' THEN 'bad_class' END,
        CASE WHEN contains(value, '#COLOR#') THEN 'template_token' END,
        CASE WHEN value = coalesce(nullif(others_label, ''), 'Other values')
            THEN 'others_clash' END,
        CASE WHEN regexp_matches(url, '["<>]') THEN 'url_markup' END,
        CASE WHEN regexp_matches(url, '^[^/?#]*:')
            AND NOT regexp_matches(url, '^[hH][tT][tT][pP][sS]?://') THEN 'url_scheme' END
    ]) AS issue
    FROM cleaned LEFT JOIN charts USING (chart_id)
)
SELECT chart_id, issue, count(*) AS n_rows, min(id) AS first_id
FROM issues
WHERE issue IS NOT NULL
GROUP BY ALL
