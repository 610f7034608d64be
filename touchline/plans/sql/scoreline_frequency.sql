WITH s AS (SELECT * FROM match_results WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL)
SELECT home_team_score, away_team_score, CAST(COUNT(*) AS BIGINT) AS matches,
       COUNT(*) / (SELECT COUNT(*) FROM s) AS share
FROM s GROUP BY 1, 2
