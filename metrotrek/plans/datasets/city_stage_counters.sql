SELECT (SELECT count(*) FROM msa_roster) AS msa,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM goal_rows)) AS goal,
       (SELECT count(longitude) FROM located_goal_rows) AS coord,
       count(photo_latest) + count(*) FILTER (is_legacy) AS visited,
       count(photo_latest) AS pictured,
       count(*) AS final
FROM cities
