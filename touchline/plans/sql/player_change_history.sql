WITH inc AS (
  SELECT * FROM {{ingest_player_feed}} AS parsed
  WHERE snapshot_id = 1
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY line_no DESC) = 1
), ts AS (SELECT MAX(snapshot_ts) AS t FROM player_feed WHERE snapshot_id = 1)
SELECT p.player_id, p.team_id, p.player_name, p.position, p.birthdate, p.nationality,
       p.contract_until, p.market_value,
       CASE WHEN i.player_id IS NULL THEN 'Deleted' ELSE 'Updated' END AS operation,
       (SELECT t FROM ts) AS change_time
FROM players p LEFT JOIN inc i ON p.player_id = i.player_id
WHERE i.player_id IS NULL
   OR p.team_id IS DISTINCT FROM i.team_id OR p.player_name IS DISTINCT FROM i.player_name
   OR p.position IS DISTINCT FROM i.position OR p.birthdate IS DISTINCT FROM i.birthdate
   OR p.nationality IS DISTINCT FROM i.nationality OR p.contract_until IS DISTINCT FROM i.contract_until
   OR p.market_value IS DISTINCT FROM i.market_value
