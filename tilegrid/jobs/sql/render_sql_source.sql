-- Every part as a tile, with the built-in colors for the commonest brands.
WITH items AS (
    SELECT p_partkey + 1 AS id, nullif(p_brand, '') AS value,
        count(*) OVER (PARTITION BY value) AS n
    FROM part
    WHERE p_partkey >= 0
), ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY n DESC, value NULLS LAST) AS rank FROM items
)
SELECT id, value, CASE WHEN rank > 19 THEN 'Others' ELSE value END AS label,
    ['#808080', '#dedede', '#00de00', '#0000de', '#dede00', '#de00de', '#00dede', '#a00000',
        '#00a000', '#0000a0', '#808000', '#800080', '#008080', '#600000', '#006000', '#000060',
        '#606000', '#600060', '#006060'][rank] AS color,
    rank > 19 AS is_other,
    try_cast(((id - 1) // 15)::HUGEINT * 22 + 2 AS BIGINT) AS x, (id - 1) % 15 * 22 + 24 AS y
FROM ranked
