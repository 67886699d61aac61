SELECT msa_id, state_id, msa_name, coalesce(is_goal, 1) <> 0 AS is_goal, mega_city IS NOT NULL AS mega_city,
       state_capital IS NOT NULL AS state_capital, state_largest IS NOT NULL AS state_largest, special_interest,
       population, coalesce(msa_id, '') <> '' AND coalesce(state_id, '') <> '' AS accepted
FROM msa_roster
