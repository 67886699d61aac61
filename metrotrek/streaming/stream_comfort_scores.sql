SELECT state_id, msa_id, month, noon, dusk,
       CASE WHEN noon <> dusk THEN
           round_even(greatest(0, (noon - dusk + (least(dusk - 45, 0) + least(79 - noon, 0))) / (noon - dusk))
                      * 100, 0) / 100
       END AS score
FROM readings WHERE noon IS NOT NULL AND dusk IS NOT NULL
