SELECT m.match_id, CAST(m.home_team_score + m.away_team_score AS BIGINT) AS score_goals,
       CAST(SUM(s.goals) AS BIGINT) AS player_goals,
       CAST(SUM(s.goals) - m.home_team_score - m.away_team_score AS BIGINT) AS surplus
FROM match_results m JOIN player_stats s ON s.match_id = m.match_id
GROUP BY m.match_id, m.home_team_score, m.away_team_score
HAVING SUM(s.goals) > m.home_team_score + m.away_team_score
