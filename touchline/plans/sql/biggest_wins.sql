WITH s AS (
  SELECT match_id, match_date, home_team_id, away_team_id, home_team_score, away_team_score,
         CAST(abs(home_team_score - away_team_score) AS INTEGER) AS margin
  FROM match_results WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
)
SELECT * FROM s WHERE margin = (SELECT MAX(margin) FROM s)
