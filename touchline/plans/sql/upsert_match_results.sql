WITH inc AS (
  SELECT * FROM {{ingest_match_feed}} AS parsed
  WHERE snapshot_id = 1
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY line_no DESC) = 1
)
SELECT match_id,match_date,home_team_id,away_team_id,home_team_score,away_team_score,stadium,referee FROM match_results WHERE match_id NOT IN (SELECT match_id FROM inc)
UNION ALL
SELECT match_id,match_date,home_team_id,away_team_id,home_team_score,away_team_score,stadium,referee FROM inc
