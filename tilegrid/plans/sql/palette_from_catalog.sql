-- The numbered colors of each stored set.
SELECT color_set_id, color_set_name,
    row_number() OVER (PARTITION BY color_set_id ORDER BY color_id)::INT AS slot,
    color_id, nullif(hex_value, '') AS color
FROM colors JOIN color_sets USING (color_set_id)
