-- The status and figures of every stored chart.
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
        CASE WHEN ranking = '1' THEN row_number() OVER (PARTITION BY chart_id ORDER BY min(id))
            ELSE row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST)
        END AS rank
    FROM items JOIN charts USING (chart_id)
    GROUP BY chart_id, ranking, value
), totals AS (
    SELECT chart_id, count(*) AS n_items, count(*) FILTER (id % (5 * n) = 0) AS n_ticks
    FROM items JOIN sized USING (chart_id)
    GROUP BY chart_id
), checked AS (
    SELECT chart_id, s, n, coalesce(n_items, 0) AS n_items, n_ticks,
        CASE WHEN palette_source = '1'
            THEN list_filter(string_split(coalesce(color_list, ''), ','), lambda t: t <> '')
            ELSE sets.palette END AS slots,
        CASE WHEN s IS NULL OR n IS NULL THEN 'bad_size'
            WHEN totals.n_items IS NULL THEN 'no_data'
            WHEN slots IS NULL THEN 'bad_palette'
            WHEN palette_source = '1'
                AND list_max([strlen(c) FOR c IN list_append(slots, sized.others_color)]) > 7
                THEN 'bad_palette'
            ELSE 'rendered' END AS status
    FROM sized LEFT JOIN totals USING (chart_id) LEFT JOIN sets USING (color_set_name)
), drawn AS (
    SELECT chart_id, count(slots[rank]) AS n_colored,
        coalesce(sum(n_rows) FILTER (slots[rank] IS NULL), 0)::BIGINT AS n_others,
        ceil(n_items / n)::BIGINT * (s + 2) + 2 AS width, ((n + 2) * s + 24)::BIGINT AS height,
        n_ticks
    FROM checked JOIN ranked USING (chart_id)
    WHERE status = 'rendered'
    GROUP BY ALL
)
SELECT chart_id, status, n_items, n_colored, n_others, width, height, drawn.n_ticks
FROM checked LEFT JOIN drawn USING (chart_id)
