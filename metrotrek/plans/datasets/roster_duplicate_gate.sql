SELECT coalesce(sum(copies), 0)::BIGINT AS goal_rows, count(*) AS distinct_rows,
       count(*) FILTER (copies > 1) AS repeated_groups, coalesce(sum(copies), 0) = count(*) AS passed
FROM (SELECT *, count(*) AS copies FROM goal_rows GROUP BY ALL)
