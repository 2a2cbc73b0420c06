-- Each month's shipments under one legend of the commonest brands.
WITH shipments AS (
    SELECT strftime(l_shipdate, '%Y-%m') AS chart_month, nullif(p_brand, '') AS value,
        count(*) OVER (PARTITION BY value) AS n
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
    WHERE l_shipdate IS NOT NULL
), placed AS (
    SELECT *, least(dense_rank() OVER (ORDER BY n DESC, value NULLS LAST), 20)::INT AS position
    FROM shipments
), entries AS (
    SELECT position, value AS label FROM placed WHERE position < 20 UNION SELECT 20, 'Others'
), months AS (
    SELECT chart_month, ceil(count(*) / 15)::BIGINT * 22 + 2 AS width,
        unnest(range(1, 21))::INT AS position
    FROM placed
    GROUP BY chart_month
)
SELECT chart_month, position, label, count(n) AS n_rows, width
FROM months JOIN entries USING (position) LEFT JOIN placed USING (chart_month, position)
GROUP BY ALL
