WITH counted AS (SELECT *, count(*) OVER (PARTITION BY msa_id) AS own_trips FROM stops)
SELECT a.msa_id AS msa_a, b.msa_id AS msa_b, count(*) AS shared_trips, a.own_trips AS trips_a, b.own_trips AS trips_b,
       count(*) * (SELECT count(DISTINCT trip_id) FROM stops) / (a.own_trips * b.own_trips) AS lift
FROM counted a JOIN counted b ON a.trip_id = b.trip_id AND a.msa_id < b.msa_id
GROUP BY a.msa_id, b.msa_id, a.own_trips, b.own_trips HAVING count(*) >= 3
