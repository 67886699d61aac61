SELECT state_id, month, count(*) AS metros,
       count(*) FILTER (noon IS NULL AND dusk IS NULL) AS both_missing,
       count(dusk) FILTER (noon IS NULL) AS noon_missing, count(noon) FILTER (dusk IS NULL) AS dusk_missing,
       count(*) FILTER (noon = dusk) AS flat, count(*) FILTER (dusk > noon) AS inverted,
       count(*) FILTER (noon > dusk) AS normal
FROM readings GROUP BY state_id, month
