WITH reached AS (
    SELECT state_id, msa_id, date_trunc('month', min(start_date))::DATE AS month_start
    FROM goals JOIN stops USING (msa_id) JOIN trips USING (trip_id)
    WHERE start_date IS NOT NULL GROUP BY state_id, msa_id
)
SELECT state_id, month_start, count(*) AS new_goals,
       (sum(count(*)) OVER (PARTITION BY state_id ORDER BY month_start))::BIGINT AS reached_goals,
       reached_goals / total AS reached_share
FROM reached JOIN (SELECT state_id, count(*) AS total FROM goals GROUP BY state_id) USING (state_id)
GROUP BY state_id, month_start, total
