SELECT t.team_id, t.team_name, CAST(COUNT(p.player_id) AS BIGINT) AS players,
       CAST(COUNT(p.market_value) AS BIGINT) AS valued,
       CAST(COALESCE(SUM(p.market_value), 0) AS DECIMAL(28,2)) AS total_value,
       CASE WHEN COUNT(p.market_value) > 0 THEN CAST(SUM(p.market_value) AS DOUBLE) / COUNT(p.market_value) END AS avg_value
FROM teams t LEFT JOIN players p ON p.team_id = t.team_id GROUP BY 1, 2
