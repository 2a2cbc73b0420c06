-- The no-data message of each chart without rows.
SELECT chart_id, coalesce(no_data_message, '') AS markup
FROM charts
WHERE chart_id NOT IN (SELECT chart_id FROM chart_rows)
