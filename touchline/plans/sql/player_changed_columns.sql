WITH inc AS (
  SELECT * FROM {{ingest_player_feed}} AS parsed
  WHERE snapshot_id = 1
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY line_no DESC) = 1
), c AS (
  SELECT p.player_id,
         list_filter([
           CASE WHEN p.team_id IS DISTINCT FROM i.team_id THEN 'team_id' END,
           CASE WHEN p.player_name IS DISTINCT FROM i.player_name THEN 'player_name' END,
           CASE WHEN p.position IS DISTINCT FROM i.position THEN 'position' END,
           CASE WHEN p.birthdate IS DISTINCT FROM i.birthdate THEN 'birthdate' END,
           CASE WHEN p.nationality IS DISTINCT FROM i.nationality THEN 'nationality' END,
           CASE WHEN p.contract_until IS DISTINCT FROM i.contract_until THEN 'contract_until' END,
           CASE WHEN p.market_value IS DISTINCT FROM i.market_value THEN 'market_value' END
         ], lambda x: x IS NOT NULL) AS changed_columns
  FROM players p JOIN inc i ON p.player_id = i.player_id
)
SELECT player_id, changed_columns, CAST(len(changed_columns) AS INTEGER) AS n_changed
FROM c WHERE len(changed_columns) > 0
