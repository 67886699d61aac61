WITH open AS (FROM goals JOIN points USING (state_id, msa_id) WHERE NOT is_visited),
pairs AS (
    SELECT a.state_id, a.msa_id, b.state_id AS near_state_id, b.msa_id AS near_msa_id,
           2 * 3958.8 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS miles
    FROM open a JOIN open b ON (a.state_id, a.msa_id) <> (b.state_id, b.msa_id)
)
SELECT state_id, msa_id,
       (row_number() OVER (PARTITION BY state_id, msa_id ORDER BY miles, near_state_id, near_msa_id))::INTEGER
           AS position,
       near_state_id, near_msa_id, miles
FROM pairs QUALIFY position <= 3
