-- The colors without their set, and the chart rows without their chart.
SELECT 'colors' AS table_name, color_id AS child_id, color_set_id AS parent_id
FROM colors ANTI JOIN color_sets USING (color_set_id)
WHERE color_set_id IS NOT NULL
UNION ALL
SELECT 'color_inserts', insert_id, color_set_id
FROM color_inserts
ANTI JOIN color_sets USING (color_set_id)
ANTI JOIN set_inserts USING (color_set_id)
WHERE color_set_id IS NOT NULL
UNION ALL
SELECT 'chart_rows', id, chart_id FROM chart_rows ANTI JOIN charts USING (chart_id)
