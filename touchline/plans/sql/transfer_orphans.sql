SELECT t.*, 'ForeignKeyViolation: player_id not present in players table' AS reason
FROM transfer_history t
WHERE t.player_id IS NULL OR NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = t.player_id)
