SELECT referee, CAST(COUNT(*) AS BIGINT) AS matches,
       COUNT(*) FILTER (WHERE home_team_score > away_team_score) / COUNT(*) AS home_win_share,
       COUNT(*) FILTER (WHERE home_team_score = away_team_score) / COUNT(*) AS draw_share,
       COUNT(*) FILTER (WHERE home_team_score < away_team_score) / COUNT(*) AS away_win_share
FROM match_results
WHERE referee IS NOT NULL AND home_team_score IS NOT NULL AND away_team_score IS NOT NULL
  AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
GROUP BY referee
