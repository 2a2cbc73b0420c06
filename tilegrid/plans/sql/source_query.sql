-- Each order as an item: its customer's nation as the value, and a link.
SELECT o_orderkey + 1 AS id, c_nationkey::VARCHAR AS value, '/order/' || o_orderkey AS url
FROM orders LEFT JOIN customer ON o_custkey = c_custkey
