WITH ordered AS (
    SELECT *, row_number() OVER route AS place, lag(msa_end) OVER route AS previous_end
    FROM segments WHERE trip_id IS NOT NULL AND segment_id IS NOT NULL
    WINDOW route AS (PARTITION BY trip_id ORDER BY length(segment_id), segment_id, msa_start, msa_end)
),
routes AS (
    SELECT trip_id, count(*) AS segments,
           list_filter(flatten(list([msa_start, msa_end] ORDER BY place)), lambda stop: stop IS NOT NULL) AS ends,
           count(*) FILTER (place > 1 AND msa_start IS DISTINCT FROM previous_end) AS breaks
    FROM ordered GROUP BY trip_id
)
SELECT trip_id, segments, list_filter(ends, lambda stop, i: i = 1 OR stop <> ends[i - 1]) AS stops, breaks,
       len(stops) > 1 AND stops[1] = stops[-1] AS is_round_trip
FROM routes
