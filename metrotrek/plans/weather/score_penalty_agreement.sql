SELECT state_id, count(*) AS metro_months, count(*) FILTER (score = 1) AS score_ideal,
       count(*) FILTER (penalty = 0) AS penalty_ideal,
       if(count(DISTINCT score) > 1 AND count(DISTINCT penalty) > 1, corr(score, penalty), NULL) AS correlation
FROM (
    SELECT *, round(least(dusk - 50, 0)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
              + round(least(75 - noon, 0)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS penalty
    FROM scored
)
GROUP BY state_id
