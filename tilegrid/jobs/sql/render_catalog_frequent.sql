-- The tiles of the charts that name a stored set, commonest values first.
WITH items AS (
    SELECT chart_id, id, nullif(value, '') AS value, nullif(url, '') AS url
    FROM chart_rows
    WHERE id > 0
    QUALIFY count(*) OVER (PARTITION BY chart_id, id) = 1
), sized AS (
    SELECT *,
        CASE WHEN coalesce(square_size, '') = '' THEN 20
            WHEN square_size SIMILAR TO '0*[1-9][0-9]{0,3}' THEN square_size::INT END AS s,
        CASE WHEN coalesce(per_column, '') = '' THEN 20
            WHEN per_column SIMILAR TO '0*[1-9][0-9]{0,3}' THEN per_column::INT END AS n
    FROM charts
), sets AS (
    SELECT s.*, coalesce((
        SELECT list(nullif(hex_value, '') ORDER BY color_id)
        FROM colors c WHERE c.color_set_id = s.color_set_id
    ), []) AS palette
    FROM color_sets s
    WHERE color_set_name <> ''
), ranked AS (
    SELECT chart_id, value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST) AS rank
    FROM items
    GROUP BY chart_id, value
)
SELECT i.chart_id, id, i.value,
    CASE WHEN palette[rank] IS NULL THEN coalesce(nullif(others_label, ''), 'Other values')
        ELSE i.value END AS label,
    coalesce(palette[rank], nullif(sets.others_color, '')) AS fill,
    palette[rank] IS NULL AS is_other,
    try_cast(((id - 1) // n)::HUGEINT * (s + 2) + 2 AS BIGINT) AS x,
    (id - 1) % n * (s + 2) + 24 AS y
FROM items i
JOIN sized USING (chart_id)
JOIN sets USING (color_set_name)
JOIN ranked r ON r.chart_id = i.chart_id AND r.value IS NOT DISTINCT FROM i.value
WHERE s IS NOT NULL AND n IS NOT NULL
