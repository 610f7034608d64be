SELECT s.*, 'ForeignKeyViolation: player_id not present in players table' AS reason
FROM player_stats s
WHERE s.player_id IS NULL OR NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = s.player_id)
