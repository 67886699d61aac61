SELECT *, if(end_date >= start_date, end_date - start_date + 1, NULL)::INTEGER AS days,
       (SELECT count(DISTINCT segment_id) FROM trip_route r WHERE r.trip_id = t.trip_id) AS segments,
       (SELECT count(*) FROM stops s WHERE s.trip_id = t.trip_id) AS metros,
       (SELECT count(*) FROM stops s SEMI JOIN goal_rows USING (msa_id) WHERE s.trip_id = t.trip_id) AS goals
FROM trips t
