-- What 19 colors leave as others in each chart, and the colors that cover 90%.
WITH items AS (
    SELECT chart_id, id, nullif(value, '') AS value, nullif(url, '') AS url
    FROM chart_rows
    WHERE id > 0
    QUALIFY count(*) OVER (PARTITION BY chart_id, id) = 1
), ranked AS (
    SELECT chart_id, count(*) AS n,
        row_number() OVER (PARTITION BY chart_id ORDER BY min(id)) AS by_first,
        row_number() OVER commonest AS by_count,
        sum(count(*)) OVER commonest AS covered,
        sum(count(*)) OVER (PARTITION BY chart_id) AS total
    FROM items
    GROUP BY chart_id, value
    WINDOW commonest AS (PARTITION BY chart_id ORDER BY count(*) DESC, value)
)
SELECT chart_id, sum(n)::BIGINT AS n_items, count(*) AS n_values,
    coalesce(sum(n) FILTER (by_first > 19), 0)::BIGINT AS others_first,
    coalesce(sum(n) FILTER (by_count > 19), 0)::BIGINT AS others_frequent,
    others_frequent / n_items AS others_share,
    min(by_count) FILTER (covered * 10 >= total * 9) AS colors_for_90
FROM ranked
GROUP BY chart_id
