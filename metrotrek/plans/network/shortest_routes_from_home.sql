WITH RECURSIVE links AS (
    SELECT a.msa_id AS origin, b.msa_id AS destination,
           2 * 3958.8 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS length
    FROM (SELECT msa_start, msa_end FROM segments UNION SELECT msa_end, msa_start FROM segments)
    JOIN points_by_id a ON a.msa_id = msa_start JOIN points_by_id b ON b.msa_id = msa_end
),
best (msa_id, miles, hops) USING KEY (msa_id) AS (
    SELECT 'Quillmere ZQ', 0::DOUBLE, 0
    UNION ALL
    SELECT destination, min(least(changed.miles + length, known.miles)), min(least(changed.hops + 1, known.hops))
    FROM best changed JOIN links ON origin = changed.msa_id LEFT JOIN recurring.best known ON known.msa_id = destination
    WHERE known.msa_id IS NULL OR changed.miles + length < known.miles OR changed.hops + 1 < known.hops
    GROUP BY destination
)
SELECT * FROM best
