SELECT state_id, msa_id, count(*)::INTEGER AS scored_months,
       first(month ORDER BY score DESC, month_num) AS best_month, max(score) AS best_score,
       first(month ORDER BY score, month_num) AS worst_month, min(score) AS worst_score, avg(score) AS mean_score
FROM scored GROUP BY state_id, msa_id
