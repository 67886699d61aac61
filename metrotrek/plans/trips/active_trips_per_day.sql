SELECT day, count(*) AS active, count(*) FILTER (day = start_date) AS starting,
       count(*) FILTER (day = end_date) AS ending
FROM (SELECT *, start_date + unnest(range(end_date - start_date + 1))::INTEGER AS day FROM trips)
GROUP BY day
