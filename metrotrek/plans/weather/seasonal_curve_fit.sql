WITH samples AS (
    SELECT state_id, msa_id, sheet, cos(2 * pi() * month_num / 12) AS u, sin(2 * pi() * month_num / 12) AS v,
           max(value) AS y
    FROM weather_cells WHERE state_id IS NOT NULL AND msa_id IS NOT NULL AND value IS NOT NULL
    GROUP BY state_id, msa_id, sheet, month_num
    QUALIFY count(*) OVER (PARTITION BY state_id, msa_id, sheet) >= 6
),
-- Regressing on the part of the sine that the cosine does not explain gives the sine's own weight.
orthogonal AS (SELECT *, v - u * regr_slope(v, u) OVER (PARTITION BY state_id, msa_id, sheet) AS w FROM samples),
fitted AS (
    SELECT *, regr_slope(y - c * v, u) OVER curve AS b, regr_intercept(y - c * v, u) OVER curve AS a
    FROM (SELECT *, regr_slope(y, w) OVER (PARTITION BY state_id, msa_id, sheet) AS c FROM orthogonal)
    WINDOW curve AS (PARTITION BY state_id, msa_id, sheet)
)
SELECT state_id, msa_id, sheet, count(*)::INTEGER AS readings, max(a) AS level, max(sqrt(b * b + c * c)) AS amplitude,
       sqrt(avg(pow(y - a - b * u - c * v, 2))) AS rmse,
       (count(*) FILTER (abs(y - a - b * u - c * v) > 15))::INTEGER AS suspect_months
FROM fitted GROUP BY state_id, msa_id, sheet
