SELECT *, distinct_rows > 1 AS is_conflict
FROM (
    SELECT 'msa_roster' AS sheet, state_id AS key_1, msa_id AS key_2, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows FROM msa_roster t GROUP BY ALL
    UNION ALL SELECT 'msa_visit', state_id, msa_id, count(*), count(DISTINCT t) FROM msa_visit t GROUP BY ALL
    UNION ALL SELECT 'msa_lonlat', state_id, msa_id, count(*), count(DISTINCT t) FROM msa_lonlat t GROUP BY ALL
    UNION ALL SELECT 'weather_noon', state_id, msa_id, count(*), count(DISTINCT t) FROM weather_noon t GROUP BY ALL
    UNION ALL SELECT 'weather_dusk', state_id, msa_id, count(*), count(DISTINCT t) FROM weather_dusk t GROUP BY ALL
    UNION ALL SELECT 'trip_roster', trip_id, NULL, count(*), count(DISTINCT t) FROM trip_roster t GROUP BY ALL
    UNION ALL SELECT 'trip_route', trip_id, segment_id, count(*), count(DISTINCT t) FROM trip_route t GROUP BY ALL
    UNION ALL SELECT 'trip_visit', trip_id, msa_id, count(*), count(DISTINCT t) FROM trip_visit t GROUP BY ALL
)
WHERE row_count > 1
