SELECT snapshot_id, stat_id, line_no, player_id, match_id, goals, assists, yellow_cards, red_cards, mins_played
FROM {{ingest_stat_feed}} AS parsed
QUALIFY row_number() OVER (PARTITION BY snapshot_id, stat_id ORDER BY line_no DESC) = 1
