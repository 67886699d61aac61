WITH routed AS (
    SELECT trip_id, msa_start AS msa_id FROM trip_route WHERE msa_start IS NOT NULL
    UNION SELECT trip_id, msa_end FROM trip_route WHERE msa_end IS NOT NULL
),
compared AS (
    SELECT trip_id, count(*) FILTER (routed.msa_id = stops.msa_id) AS in_both,
           list(msa_id ORDER BY msa_id) FILTER (stops.msa_id IS NULL) AS route_only,
           list(msa_id ORDER BY msa_id) FILTER (routed.msa_id IS NULL) AS log_only
    FROM routed FULL JOIN stops USING (trip_id, msa_id) GROUP BY trip_id
)
SELECT trip_id, trip_id IN (SELECT trip_id FROM trips) AS in_roster, coalesce(in_both, 0) AS in_both,
       coalesce(route_only, []) AS route_only, coalesce(log_only, []) AS log_only
FROM (SELECT trip_id FROM trip_roster UNION SELECT trip_id FROM trip_route UNION SELECT trip_id FROM trip_visit)
LEFT JOIN compared USING (trip_id)
WHERE trip_id IS NOT NULL
