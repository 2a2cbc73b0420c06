-- Each row with the listed color that its value wins by appearing early.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), listed AS (
    SELECT *, list_filter(string_split(coalesce(color_list, ''), ','), lambda t: t <> '') AS palette
    FROM charts
    WHERE chart_id IN (SELECT chart_id FROM chart_rows)
), firsts AS (
    SELECT *, min(id) OVER (PARTITION BY chart_id, value) AS first_id FROM cleaned
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY chart_id ORDER BY first_id NULLS LAST) AS r
    FROM firsts
)
SELECT chart_id, id, value,
    CASE WHEN id IS NOT NULL AND r <= len(palette) THEN r::INT END AS rank,
    CASE WHEN id IS NOT NULL THEN palette[r] END AS color
FROM ranked LEFT JOIN listed USING (chart_id)
