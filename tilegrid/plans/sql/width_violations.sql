-- The incoming texts that are too long for their columns.
WITH widths AS (
    SELECT 'chart_rows' AS table_name, 'value' AS column_name, chart_id AS row_key, id,
        strlen(value)::INT AS n_bytes, 4000 AS max_bytes
    FROM chart_rows
    UNION ALL
    SELECT 'chart_rows', 'url', chart_id, id, strlen(url)::INT, 4000 FROM chart_rows
    UNION ALL
    SELECT 'set_inserts', 'color_set_name', insert_id, NULL, strlen(color_set_name)::INT, 100
    FROM set_inserts
    UNION ALL
    SELECT 'set_inserts', 'others_color', insert_id, NULL, strlen(others_color)::INT, 7
    FROM set_inserts
    UNION ALL
    SELECT 'color_inserts', 'hex_value', insert_id, NULL, strlen(hex_value)::INT, 7
    FROM color_inserts
)
SELECT * FROM widths WHERE n_bytes > max_bytes
