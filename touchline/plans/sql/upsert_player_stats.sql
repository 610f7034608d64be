WITH inc AS (
  SELECT * FROM {{ingest_stat_feed}} AS parsed
  WHERE snapshot_id = 1
  QUALIFY row_number() OVER (PARTITION BY stat_id ORDER BY line_no DESC) = 1
)
SELECT stat_id,player_id,match_id,goals,assists,yellow_cards,red_cards,mins_played FROM player_stats WHERE stat_id NOT IN (SELECT stat_id FROM inc)
UNION ALL
SELECT stat_id,player_id,match_id,goals,assists,yellow_cards,red_cards,mins_played FROM inc
