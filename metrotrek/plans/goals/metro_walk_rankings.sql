SELECT *, if(miles_walked > 0, photo_count / miles_walked, NULL) AS photos_per_mile,
       rank() OVER (ORDER BY miles_walked DESC) AS overall_rank,
       rank() OVER (PARTITION BY state_id ORDER BY miles_walked DESC) AS state_rank
FROM (
    SELECT state_id, msa_id, max(miles_walked) FILTER (isfinite(miles_walked)) AS miles_walked,
           max(photo_count) AS photo_count
    FROM msa_visit WHERE state_id IS NOT NULL AND msa_id IS NOT NULL GROUP BY state_id, msa_id
)
WHERE miles_walked IS NOT NULL
