WITH uses (sheet, reference, target, value) AS (
    SELECT 'area_state', 'region_id', 'region', list([region_id]) FROM area_state
    UNION ALL SELECT 'msa_roster', 'state_id', 'state', list([state_id]) FROM msa_roster
    UNION ALL SELECT 'msa_visit', 'metro', 'metro', list([state_id, msa_id]) FROM msa_visit
    UNION ALL SELECT 'msa_lonlat', 'metro', 'metro', list([state_id, msa_id]) FROM msa_lonlat
    UNION ALL SELECT 'weather_noon', 'metro', 'metro', list([state_id, msa_id]) FROM weather_noon
    UNION ALL SELECT 'weather_dusk', 'metro', 'metro', list([state_id, msa_id]) FROM weather_dusk
    UNION ALL SELECT 'trip_route', 'trip_id', 'trip', list([trip_id]) FROM trip_route
    UNION ALL SELECT 'trip_route', 'msa_start', 'id', list([msa_start]) FROM trip_route
    UNION ALL SELECT 'trip_route', 'msa_end', 'id', list([msa_end]) FROM trip_route
    UNION ALL SELECT 'trip_visit', 'trip_id', 'trip', list([trip_id]) FROM trip_visit
    UNION ALL SELECT 'trip_visit', 'msa_id', 'id', list([msa_id]) FROM trip_visit
),
targets (target, value, is_listed) AS (
    SELECT 'region', [region_id], true FROM area_region
    UNION SELECT 'state', [state_id], true FROM area_state
    UNION SELECT 'metro', [state_id, msa_id], true FROM msa_roster
    UNION SELECT 'id', [msa_id], true FROM msa_roster
    UNION SELECT 'trip', [trip_id], true FROM trip_roster
),
checked AS (
    SELECT sheet, reference, value, list_count(value) < len(value) AS is_blank,
           NOT is_blank AND is_listed IS NULL AS is_orphan
    FROM (SELECT sheet, reference, target, unnest(value) AS value FROM uses) LEFT JOIN targets USING (target, value)
)
SELECT sheet, reference, count(checked.value) AS row_count, count(*) FILTER (is_blank) AS null_rows,
       count(*) FILTER (is_orphan) AS orphan_rows, count(DISTINCT checked.value) FILTER (is_orphan) AS orphan_keys
FROM (SELECT sheet, reference FROM uses) LEFT JOIN checked USING (sheet, reference)
GROUP BY sheet, reference
