WITH arrivals AS (
  SELECT player_id, MIN(snapshot_id) AS first_snapshot
  FROM (SELECT player_id, -1 AS snapshot_id FROM players
        UNION ALL SELECT player_id, snapshot_id FROM {{ingest_player_feed}} AS p) GROUP BY player_id),
versions AS (
  SELECT 'transfer_history' AS source_table, trans_id AS row_id, player_id, NULL::INT AS snapshot_id, NULL::BIGINT AS line_no FROM transfer_history
  UNION ALL SELECT 'transfer_history', trans_id, player_id, snapshot_id, line_no FROM {{ingest_transfer_feed}} AS t
  UNION ALL SELECT 'player_stats', stat_id, player_id, NULL, NULL FROM player_stats
  UNION ALL SELECT 'player_stats', stat_id, player_id, snapshot_id, line_no FROM {{ingest_stat_feed}} AS s),
newest AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY source_table, row_id ORDER BY snapshot_id DESC NULLS LAST, line_no DESC) = 1)
SELECT source_table, row_id, n.player_id, snapshot_id, a.player_id IS NOT NULL AS released
FROM newest n LEFT JOIN arrivals a ON a.player_id = n.player_id
WHERE a.player_id IS NULL OR a.first_snapshot >= COALESCE(snapshot_id, 0)
