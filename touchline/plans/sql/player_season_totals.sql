SELECT s.player_id, CAST(year(m.match_date) AS INTEGER) AS season, CAST(COUNT(*) AS BIGINT) AS appearances,
       CAST(SUM(s.goals) AS BIGINT) AS goals, CAST(SUM(s.assists) AS BIGINT) AS assists,
       CAST(SUM(s.mins_played) AS BIGINT) AS minutes
FROM player_stats s JOIN match_results m ON s.match_id = m.match_id
WHERE s.player_id IS NOT NULL GROUP BY 1, 2
