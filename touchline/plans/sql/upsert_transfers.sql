WITH inc AS (
  SELECT * FROM {{ingest_transfer_feed}} AS parsed
  WHERE snapshot_id = 1
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY line_no DESC) = 1
)
SELECT trans_id,player_id,from_team_id,to_team_id,trans_date,trans_fee,contract_duration FROM transfer_history WHERE trans_id NOT IN (SELECT trans_id FROM inc)
UNION ALL
SELECT trans_id,player_id,from_team_id,to_team_id,trans_date,trans_fee,contract_duration FROM inc
