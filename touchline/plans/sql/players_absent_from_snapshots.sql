SELECT player_id, team_id, player_name FROM players
WHERE player_id NOT IN (SELECT player_id FROM {{ingest_player_feed}} AS parsed)
