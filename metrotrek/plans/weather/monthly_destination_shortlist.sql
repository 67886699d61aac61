SELECT region_id, month,
       (row_number() OVER (PARTITION BY region_id, month
                           ORDER BY score DESC, population DESC, state_id, msa_id))::INTEGER AS position,
       state_id, msa_id, score, population
FROM goals JOIN scored USING (state_id, msa_id) JOIN area_state USING (state_id)
WHERE NOT is_visited AND region_id IS NOT NULL
QUALIFY position <= 5
