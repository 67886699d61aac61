SELECT cell_size, floor(longitude / cell_size)::INTEGER AS cell_x, floor(latitude / cell_size)::INTEGER AS cell_y,
       count(*) AS goals, count(*) FILTER (is_visited) AS visited, sum(population)::BIGINT AS population
FROM (SELECT *, unnest([4, 1, 0.25])::DOUBLE AS cell_size FROM goals JOIN points USING (state_id, msa_id))
GROUP BY ALL
