WITH
months AS (
    SELECT unnest(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec']) AS month,
           unnest(range(1, 13))::INTEGER AS month_num
),

-- One row per metro: a complete (state_id, msa_id).
visited AS (
    SELECT DISTINCT state_id, msa_id FROM msa_visit WHERE is_legacy IS NOT NULL
),
metros AS (
    SELECT state_id, msa_id,
           bool_or(coalesce(is_goal, 1) <> 0) AS is_goal,
           bool_or(visited.msa_id IS NOT NULL) AS is_visited,
           coalesce(max(population), 0) AS population,
           min(msa_name) AS msa_name,
           bool_or(coalesce(COLUMNS(['mega_city', 'state_capital', 'state_largest', 'special_interest']), '')
                   NOT IN ('', 'nan'))
    FROM msa_roster LEFT JOIN visited USING (state_id, msa_id)
    WHERE state_id IS NOT NULL AND msa_id IS NOT NULL
    GROUP BY state_id, msa_id
),
goals AS (SELECT * FROM metros WHERE is_goal),
valid_points AS (
    SELECT state_id, msa_id, longitude, latitude FROM msa_lonlat
    WHERE msa_id IS NOT NULL AND isfinite(longitude + latitude) AND abs(longitude) <= 180 AND abs(latitude) <= 90
),
points AS (
    SELECT * FROM valid_points WHERE state_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_id, msa_id ORDER BY longitude, latitude) = 1
),
points_by_id AS (
    SELECT msa_id, longitude, latitude FROM valid_points
    QUALIFY row_number() OVER (PARTITION BY msa_id ORDER BY longitude, latitude) = 1
),
checked_points AS (
    SELECT *, CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'incomplete'
                   WHEN abs(longitude) > 180 OR abs(latitude) > 90 THEN 'out_of_range'
                   WHEN longitude = 0 AND latitude = 0 THEN 'origin' END AS defect
    FROM (SELECT DISTINCT state_id, msa_id, if(isnan(longitude), NULL, longitude) AS longitude,
                          if(isnan(latitude), NULL, latitude) AS latitude
          FROM msa_lonlat WHERE state_id IS NOT NULL AND msa_id IS NOT NULL)
),
outlying_points AS (
    SELECT *, coalesce(defect, 'far') AS problem,
           CASE WHEN defect IS NULL THEN
               2 * 3958.8 * asin(sqrt(least(1, pow(sin(radians(centre_latitude - latitude) / 2), 2)
                   + cos(radians(latitude)) * cos(radians(centre_latitude))
                   * pow(sin(radians(centre_longitude - longitude) / 2), 2))))
           END AS miles_from_centre
    FROM checked_points
    LEFT JOIN (SELECT state_id, quantile_disc(longitude, 0.5) AS centre_longitude,
                      quantile_disc(latitude, 0.5) AS centre_latitude
               FROM checked_points WHERE defect IS NULL GROUP BY state_id) USING (state_id)
    WHERE defect IS NOT NULL OR miles_from_centre > 500
),

-- Weather, with null for whatever is not a finite number.
weather_rows AS (
    SELECT sheet, state_id, msa_id,
           [if(isfinite(x), x, NULL) FOR x IN [jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, "dec"]] AS year
    FROM (SELECT 'weather_noon' AS sheet, * FROM weather_noon
          UNION ALL BY NAME SELECT 'weather_dusk' AS sheet, * FROM weather_dusk)
),
weather_cells AS (
    SELECT sheet, state_id, msa_id, month, month_num, value
    FROM (SELECT *, unnest(year) AS value, unnest(range(1, 13))::INTEGER AS month_num FROM weather_rows)
    JOIN months USING (month_num)
),
readings AS (
    SELECT state_id, msa_id, month, month_num,
           max(value) FILTER (sheet = 'weather_noon') AS noon, max(value) FILTER (sheet = 'weather_dusk') AS dusk
    FROM weather_cells WHERE state_id IS NOT NULL AND msa_id IS NOT NULL
    GROUP BY ALL
),
scored AS (
    SELECT *, round_even(greatest(0, (noon - dusk + (least(dusk - 45, 0) + least(79 - noon, 0))) / (noon - dusk))
                         * 100, 0) / 100 AS score
    FROM readings WHERE noon > dusk
),
weather_pairs AS (
    SELECT coalesce(n.state_id, d.state_id) AS state_id, coalesce(n.msa_id, d.msa_id) AS msa_id,
           n.year AS noon, d.year AS dusk
    FROM (FROM weather_rows WHERE sheet = 'weather_noon') n
    FULL JOIN (FROM weather_rows WHERE sheet = 'weather_dusk') d
        ON n.state_id IS NOT DISTINCT FROM d.state_id AND n.msa_id IS NOT DISTINCT FROM d.msa_id
),
-- A penalty is rounded from the shortest decimal form of the double.
penalties AS (
    SELECT msa_id, state_id, month, month_num,
           round(least(d.value - 50, 0)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS weather_dusk,
           round(least(75 - n.value, 0)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS weather_noon,
           weather_dusk + weather_noon AS weather
    FROM (FROM weather_cells WHERE sheet = 'weather_dusk') d
    FULL JOIN (FROM weather_cells WHERE sheet = 'weather_noon') n USING (msa_id, state_id, month, month_num)
),
climate_cells AS (
    SELECT id_state, id_city, variable, month, month_num, replace(trim(cell, ' '), chr(8722), '-') AS text,
           if(regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?'), try_cast(text AS DOUBLE), NULL) AS value
    FROM (SELECT *, unnest([jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, "dec"]) AS cell,
                 unnest(range(1, 13))::INTEGER AS month_num
          FROM city_climate)
    JOIN months USING (month_num)
),
normals AS (
    SELECT id_state AS state_id, id_city AS msa_id, month, month_num,
           max(value) FILTER (variable = 'daily_max') AS daily_max,
           max(value) FILTER (variable = 'daily_mean') AS daily_mean,
           max(value) FILTER (variable = 'precipitation') AS precipitation
    FROM climate_cells WHERE id_state IS NOT NULL AND id_city IS NOT NULL
    GROUP BY ALL
),

-- The sheets' rows as they stand, joined in every combination.
goal_rows AS (
    SELECT state_id, msa_id, msa_name, mega_city IS NOT NULL AS mega_city,
           state_capital IS NOT NULL AS state_capital, state_largest IS NOT NULL AS state_largest,
           special_interest, population
    FROM msa_roster WHERE coalesce(is_goal, 1) <> 0
),
located_goal_rows AS (
    SELECT g.*, if(isnan(l.longitude), NULL, l.longitude) AS longitude,
           if(isnan(l.latitude), NULL, l.latitude) AS latitude, if(isnan(l.elevation), NULL, l.elevation) AS elevation
    FROM (SELECT DISTINCT * FROM goal_rows) g
    LEFT JOIN msa_lonlat l ON g.state_id IS NOT DISTINCT FROM l.state_id AND g.msa_id IS NOT DISTINCT FROM l.msa_id
),
cities AS (
    SELECT g.*, if(isnan(v.miles_walked), NULL, v.miles_walked) AS miles_walked, v.photo_count, v.photo_latest,
           coalesce(v.is_legacy, 0) <> 0 AS is_legacy, v.is_legacy IS NOT NULL AS is_visited, s.region_id
    FROM located_goal_rows g
    LEFT JOIN msa_visit v ON g.state_id IS NOT DISTINCT FROM v.state_id AND g.msa_id IS NOT DISTINCT FROM v.msa_id
    LEFT JOIN area_state s ON g.state_id = s.state_id
),
places AS (
    SELECT msa_id, state_id, msa_name, is_goal,
           coalesce(nullif(mega_city, 'nan'), '') AS mega_city,
           coalesce(nullif(state_capital, 'nan'), '') AS state_capital,
           coalesce(nullif(state_largest, 'nan'), '') AS state_largest,
           coalesce(nullif(special_interest, 'nan'), '') AS special_interest,
           population, if(isnan(miles_walked), NULL, miles_walked) AS miles_walked, photo_count, photo_latest,
           (photo_count IS NOT NULL)::INTEGER AS msa_visit,
           if(isnan(longitude), NULL, longitude) AS longitude, if(isnan(latitude), NULL, latitude) AS latitude
    FROM msa_roster LEFT JOIN msa_visit USING (msa_id, state_id) LEFT JOIN msa_lonlat USING (msa_id, state_id)
),

-- Every date text of the sheets, with the day that it names in any of the accepted formats.
typed_dates AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
                WHEN regexp_full_match(text, '\d{4}-\d{2}') THEN try_strptime(text, '%Y-%m')
                ELSE try_strptime(regexp_extract(text, '^\d{4}-\d{2}-\d{2}'), '%Y-%m-%d') END::DATE AS day
    FROM (SELECT photo_latest AS text FROM msa_visit UNION SELECT unnest([trip_start, trip_end]) FROM trip_roster)
),

-- Trips and edits without their repeats.
trips AS (
    SELECT trip_id, min(trip_name) AS trip_name,
           min(try_cast(regexp_extract(trip_start, '^\d{4}-\d{2}-\d{2}') AS DATE)) AS start_date,
           max(try_cast(regexp_extract(trip_end, '^\d{4}-\d{2}-\d{2}') AS DATE)) AS end_date
    FROM trip_roster WHERE trip_id IS NOT NULL
    GROUP BY trip_id
),
stops AS (SELECT DISTINCT trip_id, msa_id FROM trip_visit WHERE trip_id IS NOT NULL AND msa_id IS NOT NULL),
segments AS (SELECT DISTINCT trip_id, segment_id, msa_start, msa_end FROM trip_route),
edits AS (
    SELECT DISTINCT * REPLACE (if(isnan(miles_walked), NULL, miles_walked) AS miles_walked,
                               make_timestamp(epoch_us(edited_at)) AS edited_at,
                               make_timestamp(epoch_us(synced_at)) AS synced_at)
    FROM visit_edits
),
keyed_edits AS (SELECT * FROM edits WHERE state_id IS NOT NULL AND msa_id IS NOT NULL),
deciding_edits AS (
    SELECT *, count(*) OVER (PARTITION BY state_id, msa_id) AS edits FROM keyed_edits
    QUALIFY row_number() OVER (PARTITION BY state_id, msa_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
