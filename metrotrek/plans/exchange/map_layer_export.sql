SELECT state_id, msa_id, msa_name, coalesce(region_id, 'unknown') AS region_id, is_visited, longitude, latitude
FROM goals JOIN points USING (state_id, msa_id) LEFT JOIN area_state USING (state_id)
