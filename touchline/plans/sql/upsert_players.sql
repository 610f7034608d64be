WITH inc AS (
  SELECT * FROM {{ingest_player_feed}} AS parsed
  WHERE snapshot_id = 1
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY line_no DESC) = 1
)
SELECT player_id,team_id,player_name,position,birthdate,nationality,contract_until,market_value FROM players WHERE player_id NOT IN (SELECT player_id FROM inc)
UNION ALL
SELECT player_id,team_id,player_name,position,birthdate,nationality,contract_until,market_value FROM inc
