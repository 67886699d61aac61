WITH sized AS (SELECT *, count(*) OVER (PARTITION BY trip_id) AS size FROM stops QUALIFY size >= 3)
SELECT a.trip_id AS trip_a, b.trip_id AS trip_b, count(*) AS shared_metros,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.msa_id = b.msa_id AND a.trip_id < b.trip_id
GROUP BY a.trip_id, b.trip_id, a.size, b.size HAVING similarity >= 0.8
