WITH c AS (
  SELECT * FROM match_results
  WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
    AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
)
SELECT match_id, match_date, home_team_id AS team_id, home_team_score AS goals_for,
       away_team_score AS goals_against FROM c
UNION ALL
SELECT match_id, match_date, away_team_id, away_team_score, home_team_score FROM c
