SELECT level, area_id, count(*) AS goals, count(*) FILTER (is_visited) AS visited,
       sum(population)::BIGINT AS population,
       coalesce(sum(population) FILTER (is_visited), 0)::BIGINT AS visited_population,
       count(*) FILTER (is_visited) / count(*) AS visited_share
FROM (
    SELECT population, is_visited, unnest(['state', 'region', 'landmass', 'all']) AS level,
           unnest([state_id, coalesce(r.region_id, 'unknown'),
                   CASE WHEN r.region_id IS NULL THEN 'unknown' WHEN is_contiguous = 0 THEN 'outlying'
                        ELSE 'contiguous' END, 'all']) AS area_id
    FROM goals LEFT JOIN area_state s USING (state_id) LEFT JOIN area_region r ON s.region_id = r.region_id
)
GROUP BY level, area_id
