-- The escaped SVG of each square, linked only where that is safe.
WITH placed AS (
    SELECT chart_id, id, nullif(value, '') AS value, nullif(url, '') AS url,
        ((id - 1) // 15)::HUGEINT * 22 + 2 AS x, (id - 1) % 15 * 22 + 24 AS y
    FROM chart_rows
    WHERE id > 0
), ranked AS (
    SELECT chart_id, value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST) AS rank
    FROM placed
    GROUP BY chart_id, value
), escaped AS (
    SELECT p.chart_id, id, x, y, rank,
        coalesce(regexp_matches(url, '^[hH][tT][tT][pP][sS]?://')
            OR NOT regexp_matches(url, '^[^/?#]*:'), false) AS has_link,
        replace(replace(replace(replace(replace(
            p.value, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
            AS title,
        CASE WHEN has_link THEN replace(replace(replace(replace(replace(
            url, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
        END AS href
    FROM placed p JOIN ranked r ON r.chart_id = p.chart_id AND r.value IS NOT DISTINCT FROM p.value
)
SELECT chart_id, id, has_link, concat(
    '<g><title>', title, '</title>', '<a xlink:href="' || href || '" target="_blank">',
    '<rect x="', x, '" y="', y, '" width="20" height="20" class="',
    'c', CASE WHEN rank <= 19 THEN rank ELSE 0 END, '_', hex(chart_id::VARCHAR),
    '" style="cursor:pointer;"/>', CASE WHEN href IS NOT NULL THEN '</a>' END, '</g>') AS markup
FROM escaped
