WITH misplaced AS (
    SELECT * EXCLUDE (miles_from_centre) FROM outlying_points WHERE problem IN ('out_of_range', 'far')
),
options AS (
    SELECT *, 'swapped' AS slip, latitude AS meant_longitude, longitude AS meant_latitude FROM misplaced
    UNION ALL SELECT *, 'longitude_sign', -longitude, latitude FROM misplaced
    UNION ALL SELECT *, 'latitude_sign', longitude, -latitude FROM misplaced
    UNION ALL SELECT *, 'both_signs', -longitude, -latitude FROM misplaced
)
SELECT state_id, msa_id, longitude, latitude, slip, meant_longitude, meant_latitude,
       2 * 3958.8 * asin(sqrt(least(1, pow(sin(radians(centre_latitude - meant_latitude) / 2), 2)
           + cos(radians(meant_latitude)) * cos(radians(centre_latitude))
           * pow(sin(radians(centre_longitude - meant_longitude) / 2), 2)))) AS miles_from_centre
FROM (SELECT DISTINCT * FROM options WHERE abs(meant_longitude) <= 180 AND abs(meant_latitude) <= 90)
QUALIFY miles_from_centre <= 500
    AND row_number() OVER (PARTITION BY state_id, msa_id, longitude, latitude ORDER BY miles_from_centre, slip) = 1
