SELECT cold, hot, month, count(*) AS scored, count(*) FILTER (swept = 1) AS ideal,
       count(*) FILTER (swept = 0) AS hopeless, avg(swept) AS mean_score
FROM (
    SELECT *, round_even(greatest(0, (noon - dusk + (least(dusk - cold, 0) + least(hot - noon, 0))) / (noon - dusk))
                         * 100, 0) / 100 AS swept
    FROM (SELECT *, unnest([75, 79, 85]) AS hot FROM (SELECT *, unnest([40, 45, 50]) AS cold FROM scored))
)
GROUP BY cold, hot, month
