-- Each customer's order history as one HTML string.
WITH items AS (
    SELECT o_custkey AS chart_id, coalesce(o_orderpriority, '') AS value,
        row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey) AS id
    FROM orders
    WHERE o_custkey IS NOT NULL
), firsts AS (
    SELECT chart_id, value, row_number() OVER (PARTITION BY chart_id ORDER BY min(id)) AS rank
    FROM items
    GROUP BY chart_id, value
), totals AS (
    SELECT chart_id, count(*) AS n_items FROM items GROUP BY chart_id
), entries AS (
    SELECT chart_id, rank, coalesce(value, '') AS label, ['red', 'green', 'blue'][rank] AS color
    FROM firsts
    WHERE rank <= 3
    UNION ALL
    SELECT chart_id, 4, 'Others', '#000000' FROM totals
), tiles AS (
    SELECT i.*, CASE WHEN rank <= 3 THEN i.value ELSE 'Others' END AS label,
        ((id - 1) // 2)::HUGEINT * 12 + 2 AS x, (id - 1) % 2 * 12 + 24 AS y
    FROM items i JOIN firsts r ON r.chart_id = i.chart_id AND r.value IS NOT DISTINCT FROM i.value
), pieces AS (
    SELECT chart_id, 1 AS section, 0::BIGINT AS seq, 0 AS sub, concat(
        '<div style="display: inline-block; vertical-align: baseline; width: 100%; overflow-x: auto;"><svg width="', ceil(n_items / 2)::BIGINT * 12 + 2,
        '" height="64"><defs>') AS markup
    FROM totals
    UNION ALL
    SELECT chart_id, 2, rank, 0, printf(
        '<style type="text/css"><![CDATA[ .%s_%d { fill: %s; } ]]></style>', label, chart_id, color)
    FROM entries
    UNION ALL
    SELECT chart_id, 3, 0, 0, '</defs>' FROM totals
    UNION ALL
    SELECT chart_id, 4, id, 0, concat(
        '<g><title>', value, '</title>',
        '<rect x="', x, '" y="', y, '" width="10" height="10" class="',
        label, '_', chart_id,
        '" style="cursor:pointer;"/>', '</g>')
    FROM tiles
    UNION ALL
    SELECT chart_id, 4, id, 1,
        concat('<text x="', x, '" y="20" fill="#808080">', id // 2, '</text>')
    FROM tiles
    WHERE id % 10 = 0
    UNION ALL
    SELECT chart_id, 5, 0, 0, '</svg></div>' FROM totals
    UNION ALL
    SELECT chart_id, 6, 0, 0, '<div style="display: inline-block; vertical-align: baseline;">'
    FROM totals
    UNION ALL
    SELECT chart_id, 7, rank, 0, printf(
        '<div style="display: inline-block; margin: 5px;"><div style=" width: %dpx; height: %dpx; background-color: %s; margin: 5px; display: inline-block; vertical-align: middle;"></div><p style="display: inline-block; margin: 5px; vertical-align: middle;">%s</p></div>',
        10, 10, color, label)
    FROM entries
    UNION ALL
    SELECT chart_id, 8, 0, 0, '</div>' FROM totals
)
SELECT chart_id, n_items, string_agg(markup, chr(10) ORDER BY section, seq, sub) AS html
FROM pieces JOIN totals USING (chart_id)
GROUP BY chart_id, n_items
