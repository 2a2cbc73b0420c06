-- Each chart's 19 commonest values, its others and its canvas width.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), ranked AS (
    SELECT chart_id, value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST) AS rank
    FROM cleaned
    GROUP BY chart_id, value
), totals AS (
    SELECT chart_id, coalesce(sum(n_rows) FILTER (rank > 19), 0)::BIGINT AS n_others,
        ceil(sum(n_rows) / 15)::BIGINT * 22 + 2 AS width
    FROM ranked
    GROUP BY chart_id
)
SELECT chart_id, rank::INT AS position, value AS label, false AS is_other, n_rows, width
FROM ranked JOIN totals USING (chart_id)
WHERE rank <= 19
UNION ALL
SELECT chart_id, 20, 'Others', true, n_others, width FROM totals
