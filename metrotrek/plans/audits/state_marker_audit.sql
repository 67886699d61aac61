SELECT state_id, count(*) FILTER (state_capital) AS capitals_marked,
       coalesce(list(msa_id) FILTER (state_capital) = [capital_msa], false) AS capital_ok,
       count(*) FILTER (state_largest) AS largest_marked, first(msa_id ORDER BY population DESC, msa_id) AS largest_msa,
       coalesce(list(msa_id) FILTER (state_largest) = [largest_msa], false) AS largest_ok
FROM area_state LEFT JOIN metros USING (state_id)
GROUP BY state_id, capital_msa
