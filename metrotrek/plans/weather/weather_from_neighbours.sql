WITH known AS (
    SELECT state_id, msa_id, sheet, month, max(value) AS value FROM weather_cells WHERE value IS NOT NULL GROUP BY ALL
),
sites AS (
    SELECT state_id, msa_id, longitude, latitude, count(value) = 24 AS is_donor
    FROM points LEFT JOIN known USING (state_id, msa_id) GROUP BY ALL
),
chosen AS (
    SELECT a.state_id, a.msa_id, b.state_id AS donor_state, b.msa_id AS donor,
           2 * 3958.8 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS miles
    FROM sites a JOIN sites b ON b.is_donor AND NOT a.is_donor
    QUALIFY row_number() OVER (PARTITION BY a.state_id, a.msa_id ORDER BY miles, donor_state, donor) <= 3
),
gaps AS (
    SELECT *, unnest((SELECT list(month) FROM months)) AS month
    FROM (SELECT state_id, msa_id, unnest(['weather_noon', 'weather_dusk']) AS sheet FROM points)
    EXCEPT SELECT state_id, msa_id, sheet, month FROM known
)
SELECT g.state_id, g.msa_id, g.sheet, g.month, avg(k.value) AS estimate, max(miles) AS farthest_miles
FROM gaps g
LEFT JOIN chosen c ON g.state_id = c.state_id AND g.msa_id = c.msa_id
LEFT JOIN known k ON k.state_id = donor_state AND k.msa_id = donor AND k.sheet = g.sheet AND k.month = g.month
GROUP BY ALL
