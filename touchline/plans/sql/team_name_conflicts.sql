SELECT team_name, list_sort(list(DISTINCT team_id)) AS team_ids, CAST(COUNT(DISTINCT team_id) AS BIGINT) AS n_teams
FROM teams WHERE team_name IS NOT NULL GROUP BY team_name HAVING COUNT(DISTINCT team_id) >= 2
