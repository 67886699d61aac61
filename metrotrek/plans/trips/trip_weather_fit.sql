WITH by_id AS (
    SELECT msa_id, month, month_num, max(value) FILTER (sheet = 'weather_noon') AS noon,
           max(value) FILTER (sheet = 'weather_dusk') AS dusk
    FROM weather_cells GROUP BY ALL
),
fits AS (
    SELECT trip_id, start_date, month, month_num,
           avg(round_even(greatest(0, (noon - dusk + (least(dusk - 45, 0) + least(79 - noon, 0))) / (noon - dusk))
                          * 100, 0) / 100) AS fit
    FROM trips JOIN stops USING (trip_id) JOIN by_id USING (msa_id)
    WHERE start_date IS NOT NULL AND noon > dusk GROUP BY ALL
)
SELECT trip_id, lower(strftime(start_date, '%b')) AS start_month,
       max(fit) FILTER (month_num = month(start_date)) AS start_fit,
       first(month ORDER BY month_num) FILTER (best_fit - fit <= 1e-9) AS best_month, best_fit
FROM (SELECT *, max(fit) OVER (PARTITION BY trip_id) AS best_fit FROM fits)
GROUP BY trip_id, start_date, best_fit
