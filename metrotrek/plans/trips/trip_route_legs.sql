WITH paths AS (
    SELECT r.*, row_number() OVER () AS leg,
           [p FOR p IN [{'longitude': s.longitude, 'latitude': s.latitude}, {'longitude': alt_lon, 'latitude': alt_lat},
                        {'longitude': e.longitude, 'latitude': e.latitude}]
            IF abs(p.longitude) <= 180 AND abs(p.latitude) <= 90] AS path
    FROM (SELECT DISTINCT * FROM trip_route) r
    LEFT JOIN points_by_id s ON s.msa_id = msa_start LEFT JOIN points_by_id e ON e.msa_id = msa_end
),
lengths AS (
    SELECT leg, sum(2 * 3958.8 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                    + cos(radians(a.latitude)) * cos(radians(b.latitude))
                    * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS miles
    FROM (SELECT leg, unnest(path[:-2]) AS a, unnest(path[2:]) AS b FROM paths WHERE len(path) > 1)
    GROUP BY leg
)
SELECT trip_id, segment_id, msa_start, msa_end, alt_name, len(path)::INTEGER AS points, miles
FROM paths LEFT JOIN lengths USING (leg)
