SELECT state_id AS id_state, msa_id AS id_city,
       if(count(daily_mean) = 12, avg(daily_mean), NULL) AS mean_temperature,
       if(count(precipitation) = 12, sum(precipitation), NULL) AS total_precipitation,
       max(daily_max) AS peak_temperature,
       first(month ORDER BY daily_max DESC, month_num) FILTER (daily_max IS NOT NULL) AS hottest_month,
       first(month ORDER BY precipitation DESC, month_num) FILTER (precipitation IS NOT NULL) AS wettest_month
FROM normals GROUP BY state_id, msa_id
