WITH c AS (
  SELECT LEAST(home_team_id, away_team_id) AS team_a, GREATEST(home_team_id, away_team_id) AS team_b,
         CASE WHEN home_team_id < away_team_id THEN home_team_score ELSE away_team_score END AS ga,
         CASE WHEN home_team_id < away_team_id THEN away_team_score ELSE home_team_score END AS gb
  FROM match_results
  WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
    AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
)
SELECT team_a, team_b, CAST(COUNT(*) AS BIGINT) AS matches,
       CAST(COUNT(*) FILTER (WHERE ga > gb) AS BIGINT) AS team_a_wins,
       CAST(COUNT(*) FILTER (WHERE gb > ga) AS BIGINT) AS team_b_wins,
       CAST(COUNT(*) FILTER (WHERE ga = gb) AS BIGINT) AS draws
FROM c GROUP BY team_a, team_b
