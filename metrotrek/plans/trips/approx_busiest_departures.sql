SELECT msa_start AS msa_id, count(*) AS departures, (sum(count(*)) OVER ())::BIGINT AS total_departures
FROM trip_route WHERE msa_start IS NOT NULL
GROUP BY msa_start QUALIFY departures * 500 >= total_departures
