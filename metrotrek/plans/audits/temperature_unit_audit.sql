WITH highest AS (
    SELECT state_id, msa_id, sheet, month, max(value) AS reading FROM weather_cells
    WHERE state_id IS NOT NULL AND msa_id IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT state_id, msa_id, sheet, count(*)::INTEGER AS readings,
       avg(abs(reading - usual)) AS gap_as_typed, avg(abs(reading * 1.8 + 32 - usual)) AS gap_converted
FROM (SELECT *, quantile_disc(reading, 0.5) OVER (PARTITION BY state_id, sheet, month) AS usual FROM highest)
GROUP BY state_id, msa_id, sheet
HAVING gap_as_typed > 20 AND 2 * gap_converted < gap_as_typed
