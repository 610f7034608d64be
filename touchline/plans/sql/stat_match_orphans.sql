SELECT s.*, 'ForeignKeyViolation: match_id not present in matches table' AS reason
FROM player_stats s
WHERE s.match_id IS NULL OR NOT EXISTS (SELECT 1 FROM match_results m WHERE m.match_id = s.match_id)
