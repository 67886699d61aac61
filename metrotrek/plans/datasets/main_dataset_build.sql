SELECT state_id, region_id, state_name, statehood, coalesce(is_state, 1) <> 0 AS is_state, capital_msa,
       metro_population, msa_large, msa_population, msa_total, msa_max_elevation, msa_latest, msa_visited, msa_legacy,
       msa_visited - msa_legacy AS msa_pictured, msa_population / nullif(metro_population, 0) AS msa_pop_pct
FROM area_state
LEFT JOIN (
    SELECT state_id, count(*) FILTER (mega_city) AS msa_large, coalesce(sum(population), 0)::BIGINT AS msa_population,
           count(*) AS msa_total, max(elevation) AS msa_max_elevation, max(photo_latest) AS msa_latest,
           count(*) FILTER (is_visited) AS msa_visited, count(*) FILTER (is_legacy) AS msa_legacy
    FROM cities GROUP BY state_id
) USING (state_id)
