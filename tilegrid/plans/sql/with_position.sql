-- All orders numbered from the oldest.
SELECT o_orderkey, row_number() OVER (ORDER BY o_orderdate NULLS LAST, o_orderkey) AS position
FROM orders
