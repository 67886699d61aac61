SELECT mega_city, state_capital, state_largest, special_interest, count(*) AS metros,
       count(*) FILTER (is_goal) AS goals, count(*) FILTER (is_goal AND is_visited) AS visited_goals
FROM metros GROUP BY ALL
