SELECT nullif(id_city, '') AS id_city, nullif(id_state, '') AS id_state, nullif(variable, '') AS variable, month, value,
       CASE WHEN coalesce(text, '') = '' THEN 'blank' WHEN value IS NULL THEN 'bad' ELSE 'ok' END AS status
FROM climate_cells
