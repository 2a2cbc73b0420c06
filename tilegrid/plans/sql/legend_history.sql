-- Each chart's five commonest values over all rows loaded up to each day.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), days AS (
    SELECT *, lag(load_day) OVER (PARTITION BY chart_id ORDER BY load_day) AS day_before
    FROM (SELECT DISTINCT chart_id, loaded_at::DATE AS load_day FROM cleaned)
), legends AS (
    SELECT chart_id, load_day, day_before, value, count(*) AS n_rows, row_number() OVER (
        PARTITION BY chart_id, load_day ORDER BY count(*) DESC, value NULLS LAST)::INT AS position
    FROM days JOIN cleaned USING (chart_id)
    WHERE loaded_at::DATE <= load_day
    GROUP BY chart_id, load_day, day_before, value
    QUALIFY position <= 5
)
SELECT l.chart_id, l.load_day, l.position, l.value, l.n_rows, p.position AS previous_position
FROM legends l
LEFT JOIN legends p ON p.chart_id = l.chart_id AND p.value IS NOT DISTINCT FROM l.value
    AND p.load_day = l.day_before
