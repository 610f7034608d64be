WITH c AS (
  SELECT t.country, m.home_team_score AS h, m.away_team_score AS a
  FROM match_results m JOIN teams t ON m.home_team_id = t.team_id
  WHERE m.home_team_score IS NOT NULL AND m.away_team_score IS NOT NULL
    AND m.away_team_id IS NOT NULL AND m.home_team_id <> m.away_team_id
)
SELECT country, CAST(COUNT(*) AS BIGINT) AS matches,
       COUNT(*) FILTER (WHERE h > a) / COUNT(*) AS home_win_share,
       COUNT(*) FILTER (WHERE h = a) / COUNT(*) AS draw_share,
       COUNT(*) FILTER (WHERE h < a) / COUNT(*) AS away_win_share
FROM c GROUP BY country
