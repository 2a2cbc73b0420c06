-- One chart of orders per market segment, colored by nation.
WITH items AS (
    SELECT c_mktsegment AS chart_id, o_orderkey, n_name AS value, row_number() OVER (
        PARTITION BY c_mktsegment ORDER BY o_orderdate NULLS LAST, o_orderkey) AS id
    FROM orders
    JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    WHERE c_mktsegment <> ''
), ranked AS (
    SELECT chart_id, value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST) AS rank
    FROM items
    GROUP BY chart_id, value
)
SELECT i.chart_id, id, o_orderkey, i.value, CASE WHEN rank <= 19 THEN rank::INT END AS slot,
    CASE WHEN rank <= 19 THEN i.value ELSE 'Others' END AS label,
    ((id - 1) // 15 * 22 + 2)::BIGINT AS x, ((id - 1) % 15 * 22 + 24)::BIGINT AS y
FROM items i JOIN ranked r ON r.chart_id = i.chart_id AND r.value IS NOT DISTINCT FROM i.value
