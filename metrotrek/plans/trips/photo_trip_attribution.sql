WITH photos AS (
    SELECT DISTINCT state_id, msa_id, try_cast(regexp_extract(photo_latest, '^\d{4}-\d{2}-\d{2}') AS DATE) AS photo_date
    FROM msa_visit WHERE state_id IS NOT NULL AND msa_id IS NOT NULL AND photo_date IS NOT NULL
)
SELECT state_id, p.msa_id, photo_date, count(t.trip_id) AS candidates,
       first(t.trip_id ORDER BY start_date DESC, t.trip_id) AS trip_id
FROM photos p
LEFT JOIN (FROM stops JOIN trips USING (trip_id)) t
    ON p.msa_id = t.msa_id AND photo_date BETWEEN start_date AND end_date
GROUP BY state_id, p.msa_id, photo_date
