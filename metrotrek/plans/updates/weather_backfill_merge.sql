WITH entered AS (
    SELECT state_id, msa_id, month_num, max(value) AS noon, true AS on_sheet
    FROM weather_cells WHERE sheet = 'weather_noon' AND state_id IS NOT NULL AND msa_id IS NOT NULL
    GROUP BY ALL
),
merged AS (
    SELECT state_id, msa_id, list(coalesce(noon, daily_max) ORDER BY month_num) AS year,
           (count(daily_max) FILTER (noon IS NULL))::INTEGER AS filled_cells, count(on_sheet) = 0 AS inserted
    FROM entered FULL JOIN normals USING (state_id, msa_id, month_num)
    GROUP BY ALL
)
SELECT state_id, msa_id,
       year[1] AS jan, year[2] AS feb, year[3] AS mar, year[4] AS apr, year[5] AS may, year[6] AS jun,
       year[7] AS jul, year[8] AS aug, year[9] AS sep, year[10] AS oct, year[11] AS nov, year[12] AS "dec",
       filled_cells, inserted
FROM merged WHERE NOT inserted OR filled_cells > 0
