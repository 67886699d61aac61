WITH sized AS (SELECT state_id, msa_id, is_visited, greatest(population, 0) AS population FROM goals),
states AS (
    SELECT state_id, sum(population) AS total, coalesce(sum(population) FILTER (is_visited), 0) AS done
    FROM sized GROUP BY state_id
)
SELECT state_id, msa_id, row_number() OVER queue AS position, population,
       (done + sum(population) OVER queue) / total AS covered_share
FROM sized JOIN states USING (state_id) WHERE NOT is_visited
WINDOW queue AS (PARTITION BY state_id ORDER BY population DESC, msa_id)
QUALIFY (done + sum(population) OVER queue - population) * 10 < total * 9
