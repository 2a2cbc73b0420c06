-- A hundred squares per chart, shared among its entries by largest remainder.
WITH cleaned AS (
    SELECT * REPLACE (nullif(value, '') AS value, nullif(url, '') AS url) FROM chart_rows
), ranked AS (
    SELECT chart_id, value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, value NULLS LAST) AS rank
    FROM cleaned
    GROUP BY chart_id, value
), entries AS (
    SELECT chart_id, least(rank, 8)::INT AS position,
        CASE WHEN rank > 7 THEN 'Others' ELSE value END AS label, sum(n_rows) AS c
    FROM ranked
    GROUP BY ALL
), quotas AS (
    SELECT *, 100 * c // sum(c) OVER chart AS quota, 100 * c % sum(c) OVER chart AS remainder
    FROM entries
    WINDOW chart AS (PARTITION BY chart_id)
), shares AS (
    SELECT *, quota + (
        row_number() OVER (PARTITION BY chart_id ORDER BY remainder DESC, position)
        <= 100 - sum(quota) OVER (PARTITION BY chart_id))::INT AS share
    FROM quotas
), squares AS (
    SELECT chart_id, row_number() OVER (PARTITION BY chart_id ORDER BY position) AS id,
        position, label
    FROM (SELECT *, unnest(range(share::BIGINT)) FROM shares)
)
SELECT *, ((id - 1) // 10 * 22 + 2)::BIGINT AS x, ((id - 1) % 10 * 22 + 24)::BIGINT AS y
FROM squares
