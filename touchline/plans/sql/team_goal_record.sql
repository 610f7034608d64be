SELECT team_id, CAST(COUNT(*) AS BIGINT) AS matches, CAST(SUM(goals_for) AS BIGINT) AS goals_for,
       CAST(SUM(goals_against) AS BIGINT) AS goals_against,
       CAST(SUM(goals_for) - SUM(goals_against) AS BIGINT) AS goal_difference,
       CAST(COUNT(*) FILTER (WHERE goals_against = 0) AS BIGINT) AS clean_sheets
FROM {{counted_team_results}} AS tr GROUP BY team_id
