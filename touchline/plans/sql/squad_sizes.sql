SELECT team_id, CAST(COUNT(*) AS BIGINT) AS player_count
FROM players WHERE team_id IS NOT NULL GROUP BY team_id
