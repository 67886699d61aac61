WITH profiles AS (
    SELECT 'area_region' AS sheet, {'type': typeof(first(COLUMNS(*))), 'cells': list(COLUMNS(*)::VARCHAR)}
    FROM area_region
    UNION ALL BY NAME
    SELECT 'area_state' AS sheet, {'type': typeof(first(COLUMNS(*))), 'cells': list(COLUMNS(*)::VARCHAR)}
    FROM area_state
    UNION ALL BY NAME
    SELECT 'msa_roster' AS sheet, {'type': typeof(first(COLUMNS(*))), 'cells': list(COLUMNS(*)::VARCHAR)}
    FROM msa_roster
    UNION ALL BY NAME
    SELECT 'msa_visit' AS sheet, {'type': typeof(first(COLUMNS(*))), 'cells': list(COLUMNS(*)::VARCHAR)}
    FROM msa_visit
    UNION ALL BY NAME
    SELECT 'msa_lonlat' AS sheet, {'type': typeof(first(COLUMNS(*))), 'cells': list(COLUMNS(*)::VARCHAR)}
    FROM msa_lonlat
    UNION ALL BY NAME
    SELECT 'weather_noon' AS sheet, {'type': typeof(first(COLUMNS(*))), 'cells': list(COLUMNS(*)::VARCHAR)}
    FROM weather_noon
    UNION ALL BY NAME
    SELECT 'weather_dusk' AS sheet, {'type': typeof(first(COLUMNS(*))), 'cells': list(COLUMNS(*)::VARCHAR)}
    FROM weather_dusk
    UNION ALL BY NAME
    SELECT 'trip_roster' AS sheet, {'type': typeof(first(COLUMNS(*))), 'cells': list(COLUMNS(*)::VARCHAR)}
    FROM trip_roster
    UNION ALL BY NAME
    SELECT 'trip_route' AS sheet, {'type': typeof(first(COLUMNS(*))), 'cells': list(COLUMNS(*)::VARCHAR)}
    FROM trip_route
    UNION ALL BY NAME
    SELECT 'trip_visit' AS sheet, {'type': typeof(first(COLUMNS(*))), 'cells': list(COLUMNS(*)::VARCHAR)}
    FROM trip_visit
)
SELECT sheet, column_name, replace(lower(profile.type), 'varchar', 'string') AS column_type,
       coalesce(len(profile.cells), 0) AS row_count,
       coalesce(len([x FOR x IN profile.cells IF x IS NULL OR (profile.type = 'DOUBLE' AND x LIKE '%nan')]), 0)
           AS null_count
FROM profiles UNPIVOT (profile FOR column_name IN (COLUMNS(* EXCLUDE (sheet))))
WHERE column_name NOT IN ('metro_population', 'is_legacy', 'elevation')
