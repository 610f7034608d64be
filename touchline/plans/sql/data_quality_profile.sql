SELECT 'teams' AS table_name, 'team_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(team_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT team_id) AS BIGINT) AS distinct_count FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'team_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(team_name) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT team_name) AS BIGINT) AS distinct_count FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'founded_year' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(founded_year) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT founded_year) AS BIGINT) AS distinct_count FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'home_city' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(home_city) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT home_city) AS BIGINT) AS distinct_count FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'manager_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(manager_name) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT manager_name) AS BIGINT) AS distinct_count FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'stadium_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(stadium_name) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT stadium_name) AS BIGINT) AS distinct_count FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'stadium_capacity' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(stadium_capacity) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT stadium_capacity) AS BIGINT) AS distinct_count FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'country' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(country) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT country) AS BIGINT) AS distinct_count FROM teams
UNION ALL
SELECT 'players' AS table_name, 'player_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(player_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT player_id) AS BIGINT) AS distinct_count FROM players
UNION ALL
SELECT 'players' AS table_name, 'team_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(team_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT team_id) AS BIGINT) AS distinct_count FROM players
UNION ALL
SELECT 'players' AS table_name, 'player_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(player_name) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT player_name) AS BIGINT) AS distinct_count FROM players
UNION ALL
SELECT 'players' AS table_name, 'position' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(position) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT position) AS BIGINT) AS distinct_count FROM players
UNION ALL
SELECT 'players' AS table_name, 'birthdate' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(birthdate) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT birthdate) AS BIGINT) AS distinct_count FROM players
UNION ALL
SELECT 'players' AS table_name, 'nationality' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(nationality) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT nationality) AS BIGINT) AS distinct_count FROM players
UNION ALL
SELECT 'players' AS table_name, 'contract_until' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(contract_until) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT contract_until) AS BIGINT) AS distinct_count FROM players
UNION ALL
SELECT 'players' AS table_name, 'market_value' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(market_value) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT market_value) AS BIGINT) AS distinct_count FROM players
UNION ALL
SELECT 'match_results' AS table_name, 'match_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(match_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT match_id) AS BIGINT) AS distinct_count FROM match_results
UNION ALL
SELECT 'match_results' AS table_name, 'match_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(match_date) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT match_date) AS BIGINT) AS distinct_count FROM match_results
UNION ALL
SELECT 'match_results' AS table_name, 'home_team_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(home_team_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT home_team_id) AS BIGINT) AS distinct_count FROM match_results
UNION ALL
SELECT 'match_results' AS table_name, 'away_team_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(away_team_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT away_team_id) AS BIGINT) AS distinct_count FROM match_results
UNION ALL
SELECT 'match_results' AS table_name, 'home_team_score' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(home_team_score) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT home_team_score) AS BIGINT) AS distinct_count FROM match_results
UNION ALL
SELECT 'match_results' AS table_name, 'away_team_score' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(away_team_score) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT away_team_score) AS BIGINT) AS distinct_count FROM match_results
UNION ALL
SELECT 'match_results' AS table_name, 'stadium' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(stadium) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT stadium) AS BIGINT) AS distinct_count FROM match_results
UNION ALL
SELECT 'match_results' AS table_name, 'referee' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(referee) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT referee) AS BIGINT) AS distinct_count FROM match_results
UNION ALL
SELECT 'player_stats' AS table_name, 'stat_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(stat_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT stat_id) AS BIGINT) AS distinct_count FROM player_stats
UNION ALL
SELECT 'player_stats' AS table_name, 'player_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(player_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT player_id) AS BIGINT) AS distinct_count FROM player_stats
UNION ALL
SELECT 'player_stats' AS table_name, 'match_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(match_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT match_id) AS BIGINT) AS distinct_count FROM player_stats
UNION ALL
SELECT 'player_stats' AS table_name, 'goals' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(goals) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT goals) AS BIGINT) AS distinct_count FROM player_stats
UNION ALL
SELECT 'player_stats' AS table_name, 'assists' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(assists) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT assists) AS BIGINT) AS distinct_count FROM player_stats
UNION ALL
SELECT 'player_stats' AS table_name, 'yellow_cards' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(yellow_cards) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT yellow_cards) AS BIGINT) AS distinct_count FROM player_stats
UNION ALL
SELECT 'player_stats' AS table_name, 'red_cards' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(red_cards) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT red_cards) AS BIGINT) AS distinct_count FROM player_stats
UNION ALL
SELECT 'player_stats' AS table_name, 'mins_played' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(mins_played) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT mins_played) AS BIGINT) AS distinct_count FROM player_stats
UNION ALL
SELECT 'transfer_history' AS table_name, 'trans_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(trans_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT trans_id) AS BIGINT) AS distinct_count FROM transfer_history
UNION ALL
SELECT 'transfer_history' AS table_name, 'player_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(player_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT player_id) AS BIGINT) AS distinct_count FROM transfer_history
UNION ALL
SELECT 'transfer_history' AS table_name, 'from_team_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(from_team_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT from_team_id) AS BIGINT) AS distinct_count FROM transfer_history
UNION ALL
SELECT 'transfer_history' AS table_name, 'to_team_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(to_team_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT to_team_id) AS BIGINT) AS distinct_count FROM transfer_history
UNION ALL
SELECT 'transfer_history' AS table_name, 'trans_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(trans_date) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT trans_date) AS BIGINT) AS distinct_count FROM transfer_history
UNION ALL
SELECT 'transfer_history' AS table_name, 'trans_fee' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(trans_fee) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT trans_fee) AS BIGINT) AS distinct_count FROM transfer_history
UNION ALL
SELECT 'transfer_history' AS table_name, 'contract_duration' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(contract_duration) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT contract_duration) AS BIGINT) AS distinct_count FROM transfer_history
