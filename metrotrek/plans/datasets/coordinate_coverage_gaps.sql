SELECT state_id, msa_id, count(*) AS gap_rows, (sum(count(*)) OVER ())::BIGINT AS total_gap_rows
FROM places WHERE is_goal = 1 AND longitude IS NULL
GROUP BY state_id, msa_id
