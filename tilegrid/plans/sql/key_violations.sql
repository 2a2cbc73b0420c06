-- Repeated and missing keys in the chart rows and in the catalog with its waiting inserts.
WITH sets AS (
    FROM color_sets UNION ALL BY NAME FROM set_inserts
), keys AS (
    SELECT 'item_id' AS rule_name, chart_id, id::VARCHAR AS key_text FROM chart_rows
    UNION ALL
    SELECT 'set_key', NULL, color_set_id::VARCHAR FROM sets
    UNION ALL
    SELECT 'set_name', NULL, nullif(color_set_name, '') FROM sets
    UNION ALL
    SELECT 'color_key', NULL, color_id::VARCHAR
    FROM (FROM colors UNION ALL BY NAME FROM color_inserts)
)
SELECT *, CASE WHEN key_text IS NULL THEN 'missing' ELSE 'repeated' END AS reason,
    count(*) AS n_rows
FROM keys
WHERE key_text IS NOT NULL OR rule_name = 'item_id'
GROUP BY rule_name, chart_id, key_text
HAVING key_text IS NULL OR n_rows > 1
