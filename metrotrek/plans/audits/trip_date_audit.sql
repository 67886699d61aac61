WITH typed AS (
    SELECT trip_id, count(trip_start) = 0 OR count(trip_end) = 0 AS is_missing,
           min(s.day) FILTER (trip_start LIKE '%/%') AS slashed_start, min(s.day) AS any_start,
           max(e.day) FILTER (trip_end LIKE '%/%') AS slashed_end, max(e.day) AS any_end
    FROM trip_roster LEFT JOIN typed_dates s ON trip_start = s.text LEFT JOIN typed_dates e ON trip_end = e.text
    GROUP BY trip_id
),
days AS (
    SELECT *, coalesce(start_date, slashed_start) AS full_start, coalesce(end_date, slashed_end) AS full_end,
           coalesce(full_start, any_start) AS earliest, coalesce(full_end, last_day(any_end)) AS latest
    FROM trips JOIN typed USING (trip_id)
    WHERE NOT coalesce(start_date <= end_date, false)
)
SELECT trip_id,
       CASE WHEN is_missing THEN 'missing'
            WHEN earliest IS NULL OR latest IS NULL THEN 'unreadable'
            WHEN days.start_date IS NULL OR days.end_date IS NULL THEN 'other_format'
            ELSE 'swapped' END AS problem,
       CASE WHEN earliest <= latest THEN earliest WHEN full_start > full_end THEN full_end
            WHEN earliest > latest THEN full_start END AS start_date,
       CASE WHEN earliest <= latest THEN latest WHEN full_start > full_end THEN full_start
            WHEN earliest > latest THEN full_end END AS end_date
FROM days
