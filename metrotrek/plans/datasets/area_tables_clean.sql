SELECT state_id, state_name, s.region_id, capital_msa, metro_population, nullif(statehood, -1) AS statehood,
       coalesce(is_state, 1) <> 0 AS is_state, region_name,
       CASE WHEN r.region_id IS NOT NULL THEN coalesce(is_contiguous, 1) <> 0 END AS is_contiguous
FROM area_state s LEFT JOIN area_region r ON s.region_id = r.region_id
