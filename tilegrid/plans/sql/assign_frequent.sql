-- Each row with the color that its value wins among the table's eight commonest.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), counted AS (
    SELECT chart_id, id, value, count(*) OVER (PARTITION BY value) AS value_count FROM cleaned
), ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY value_count DESC, value NULLS LAST) AS r FROM counted
)
SELECT chart_id, id, value,
    CASE WHEN id IS NOT NULL AND r <= 8 THEN r::INT END AS rank,
    string_split('#c9452f #e3a72b #1f7a85 #35589c #5f9a3e #8b4aa8 #d9739f #7a5c3a', ' ')[rank]
        AS color
FROM ranked
