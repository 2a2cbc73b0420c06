-- Each value's slot in its dashboard's legend and in its chart's.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), ranked AS (
    SELECT chart_id, value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST) AS rank
    FROM cleaned
    GROUP BY chart_id, value
), shared AS (
    SELECT dashboard_id, value, row_number() OVER (
        PARTITION BY dashboard_id ORDER BY count(*) DESC, value NULLS LAST) AS rank
    FROM cleaned JOIN charts USING (chart_id)
    GROUP BY dashboard_id, value
)
SELECT c.dashboard_id, chart_id, r.value,
    CASE WHEN s.rank <= 7 THEN s.rank::INT END AS shared_slot,
    CASE WHEN r.rank <= 7 THEN r.rank::INT END AS own_slot, n_rows
FROM ranked r
JOIN charts c USING (chart_id)
JOIN shared s ON s.dashboard_id = c.dashboard_id AND s.value IS NOT DISTINCT FROM r.value
WHERE s.rank <= 7 OR r.rank <= 7
