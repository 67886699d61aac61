WITH typed AS (
    SELECT msa_id, count(*) AS row_count
    FROM (SELECT msa_id FROM msa_visit UNION ALL SELECT msa_id FROM msa_lonlat
          UNION ALL SELECT msa_id FROM weather_rows UNION ALL SELECT msa_id FROM trip_visit)
    ANTI JOIN msa_roster USING (msa_id)
    WHERE msa_id IS NOT NULL GROUP BY msa_id
),
folded AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(msa_id)), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ') AS text
    FROM (FROM typed UNION ALL SELECT DISTINCT msa_id, NULL FROM msa_roster WHERE msa_id IS NOT NULL)
),
-- Each text as it is (place 0) and with each of its characters left out.
variants AS (
    SELECT *, if(place = 0, text, text[:place - 1] || text[place + 1:]) AS variant
    FROM (SELECT *, unnest(range(length(text) + 1)) AS place FROM folded)
),
near AS (
    SELECT DISTINCT t.msa_id, r.msa_id AS roster_id, (t.text <> r.text)::INTEGER AS distance
    FROM variants t JOIN variants r USING (variant)
    WHERE t.row_count IS NOT NULL AND r.row_count IS NULL AND (t.place = r.place OR t.place = 0 OR r.place = 0)
)
SELECT msa_id AS typed_id, row_count, min(roster_id) AS roster_id, min(distance) AS distance,
       count(roster_id) AS candidates
FROM typed LEFT JOIN (FROM near QUALIFY distance = min(distance) OVER (PARTITION BY msa_id)) USING (msa_id)
GROUP BY ALL
