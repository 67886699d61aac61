SELECT state_id, msa_id,
       score[1] AS jan, score[2] AS feb, score[3] AS mar, score[4] AS apr, score[5] AS may, score[6] AS jun,
       score[7] AS jul, score[8] AS aug, score[9] AS sep, score[10] AS oct, score[11] AS nov, score[12] AS "dec"
FROM (
    SELECT state_id, msa_id,
           [CASE WHEN share > 0 THEN round_even(share * 100, 0) / 100 WHEN share <= 0 THEN 0 END FOR share IN
            [(noon[m] - dusk[m] + (least(dusk[m] - 45, 0) + least(79 - noon[m], 0))) / nullif(noon[m] - dusk[m], 0)
             FOR m IN range(1, 13)]] AS score
    FROM weather_pairs
)
