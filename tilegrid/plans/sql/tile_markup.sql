-- The unescaped SVG of each square.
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
)
SELECT p.chart_id, id, concat(
        '<g><title>', p.value, '</title>', '<a xlink:href="' || url || '" target="_blank">',
        '<rect x="', x, '" y="', y, '" width="20" height="20" class="',
        CASE WHEN rank <= 19 THEN p.value ELSE 'Others' END, '_', p.chart_id,
        '" style="cursor:pointer;"/>', CASE WHEN url IS NOT NULL THEN '</a>' END, '</g>') AS markup,
    strlen(markup) > 4000 AS too_long
FROM placed p JOIN ranked r ON r.chart_id = p.chart_id AND r.value IS NOT DISTINCT FROM p.value
