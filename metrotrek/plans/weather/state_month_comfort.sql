WITH means AS (
    SELECT state_id, month, sum(population * score) / sum(population) AS score
    FROM goals JOIN scored USING (state_id, msa_id) WHERE population > 0 GROUP BY state_id, month
)
SELECT state_id, goals,
       max(score) FILTER (month = 'jan') AS jan, max(score) FILTER (month = 'feb') AS feb,
       max(score) FILTER (month = 'mar') AS mar, max(score) FILTER (month = 'apr') AS apr,
       max(score) FILTER (month = 'may') AS may, max(score) FILTER (month = 'jun') AS jun,
       max(score) FILTER (month = 'jul') AS jul, max(score) FILTER (month = 'aug') AS aug,
       max(score) FILTER (month = 'sep') AS sep, max(score) FILTER (month = 'oct') AS oct,
       max(score) FILTER (month = 'nov') AS nov, max(score) FILTER (month = 'dec') AS "dec"
FROM (SELECT state_id, count(*) AS goals FROM goals GROUP BY state_id) LEFT JOIN means USING (state_id)
GROUP BY state_id, goals
