SELECT msa_id, count(*) AS trips, count(start_date) AS dated_trips, min(start_date) AS first_start,
       max(start_date) AS last_start,
       first(trip_id ORDER BY start_date, trip_id) FILTER (start_date IS NOT NULL) AS first_trip_id,
       max(gap)::INTEGER AS longest_gap_days
FROM (SELECT *, start_date - lag(start_date) OVER (PARTITION BY msa_id ORDER BY start_date) AS gap
      FROM stops LEFT JOIN trips USING (trip_id))
GROUP BY msa_id
