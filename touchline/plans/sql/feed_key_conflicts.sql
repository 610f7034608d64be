SELECT 'team_feed' AS feed, snapshot_id, team_id AS key_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT struct_pack(team_id := team_id, team_name := team_name, founded_year := founded_year, home_city := home_city, manager_name := manager_name, stadium_name := stadium_name, stadium_capacity := stadium_capacity, country := country)) AS BIGINT) AS versions,
       MAX(line_no) AS last_line_no
FROM {{ingest_team_feed}} AS parsed
GROUP BY snapshot_id, team_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'player_feed' AS feed, snapshot_id, player_id AS key_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT struct_pack(player_id := player_id, team_id := team_id, player_name := player_name, position := position, birthdate := birthdate, nationality := nationality, contract_until := contract_until, market_value := market_value)) AS BIGINT) AS versions,
       MAX(line_no) AS last_line_no
FROM {{ingest_player_feed}} AS parsed
GROUP BY snapshot_id, player_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'match_feed' AS feed, snapshot_id, match_id AS key_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT struct_pack(match_id := match_id, match_date := match_date, home_team_id := home_team_id, away_team_id := away_team_id, home_team_score := home_team_score, away_team_score := away_team_score, stadium := stadium, referee := referee)) AS BIGINT) AS versions,
       MAX(line_no) AS last_line_no
FROM {{ingest_match_feed}} AS parsed
GROUP BY snapshot_id, match_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'stat_feed' AS feed, snapshot_id, stat_id AS key_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT struct_pack(stat_id := stat_id, player_id := player_id, match_id := match_id, goals := goals, assists := assists, yellow_cards := yellow_cards, red_cards := red_cards, mins_played := mins_played)) AS BIGINT) AS versions,
       MAX(line_no) AS last_line_no
FROM {{ingest_stat_feed}} AS parsed
GROUP BY snapshot_id, stat_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'transfer_feed' AS feed, snapshot_id, trans_id AS key_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT struct_pack(trans_id := trans_id, player_id := player_id, from_team_id := from_team_id, to_team_id := to_team_id, trans_date := trans_date, trans_fee := trans_fee, contract_duration := contract_duration)) AS BIGINT) AS versions,
       MAX(line_no) AS last_line_no
FROM {{ingest_transfer_feed}} AS parsed
GROUP BY snapshot_id, trans_id HAVING COUNT(*) >= 2
