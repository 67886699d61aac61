SELECT state_id, count(*) AS goals, count(*) FILTER (flagged) AS by_flag, count(*) FILTER (counted) AS by_photo_count,
       count(*) FILTER (dated) AS by_photo_date, count(*) FILTER (old) AS legacy,
       legacy + by_photo_date AS by_counter, by_flag - legacy AS pictured_by_difference,
       count(*) FILTER ((flagged OR counted OR dated) AND NOT (flagged AND counted AND dated)) AS disputed
FROM (
    SELECT state_id, msa_id, count(is_legacy) > 0 AS flagged, count(photo_count) > 0 AS counted,
           count(photo_latest) > 0 AS dated, count(nullif(is_legacy, 0)) > 0 AS old
    FROM goals LEFT JOIN msa_visit USING (state_id, msa_id) GROUP BY ALL
)
GROUP BY state_id
