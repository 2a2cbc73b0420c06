-- The timely and late rows of each chart and day, with the commonest timely value.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), counts AS (
    SELECT chart_id, created_at::DATE AS chart_day, value,
        count(*) FILTER (loaded_at::DATE - created_at::DATE <= 2) AS timely,
        count(*) FILTER (loaded_at::DATE - created_at::DATE > 2) AS late
    FROM cleaned
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT chart_id, chart_day, sum(timely)::BIGINT AS n_items, sum(late)::BIGINT AS n_late,
    first(value ORDER BY timely DESC, value NULLS LAST) FILTER (timely > 0) AS top_value,
    nullif(max(timely), 0) AS top_count, ceil(nullif(n_items, 0) / 15)::BIGINT * 22 + 2 AS width
FROM counts
GROUP BY chart_id, chart_day
