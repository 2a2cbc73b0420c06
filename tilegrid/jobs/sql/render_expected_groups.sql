-- The figures of every customer's chart of open orders.
WITH items AS (
    SELECT o_custkey AS chart_id, nullif(o_orderpriority, '') AS value,
        row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey) AS id
    FROM orders
    WHERE o_orderstatus = 'O'
), ranked AS (
    SELECT chart_id, count(*) AS n_rows,
        row_number() OVER (PARTITION BY chart_id ORDER BY min(id)) AS rank
    FROM items
    GROUP BY chart_id, value
), drawn AS (
    SELECT chart_id, sum(n_rows)::BIGINT AS total, count(*) FILTER (rank <= 3) + 1 AS n_legend,
        coalesce(sum(n_rows) FILTER (rank > 3), 0)::BIGINT AS n_others
    FROM ranked
    GROUP BY chart_id
)
SELECT c_custkey AS chart_id, CASE WHEN total IS NULL THEN 'no_data' ELSE 'rendered' END AS status,
    coalesce(total, 0) AS n_items, n_legend, n_others, (total + 14) // 15 * 22 + 2 AS width,
    CASE WHEN total IS NULL THEN 'No open orders.' END AS message
FROM customer LEFT JOIN drawn ON c_custkey = drawn.chart_id
