WITH states AS (SELECT msa_id, min(state_id) AS state_id FROM msa_roster GROUP BY msa_id)
SELECT coalesce(s.state_id, 'unknown') AS from_state, coalesce(e.state_id, 'unknown') AS to_state,
       count(*) AS segments, count(DISTINCT trip_id) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share
FROM segments LEFT JOIN states s ON s.msa_id = msa_start LEFT JOIN states e ON e.msa_id = msa_end
WHERE trip_id IS NOT NULL
GROUP BY from_state, to_state
