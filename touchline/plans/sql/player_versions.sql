WITH seen AS (
  SELECT NULL::INT AS snapshot_id, NULL::TIMESTAMP AS valid_from, player_id, team_id, player_name, position, birthdate,
         nationality, contract_until, market_value FROM players
  UNION ALL
  SELECT p.snapshot_id, f.snapshot_ts, p.player_id, team_id, player_name, p.position, birthdate, p.nationality, contract_until, market_value
  FROM {{ingest_player_feed}} AS p JOIN player_feed f ON f.snapshot_id = p.snapshot_id AND f.line_no = p.line_no
  QUALIFY row_number() OVER (PARTITION BY p.snapshot_id, p.player_id ORDER BY p.line_no DESC) = 1),
compared AS (
  SELECT *, row(team_id, player_name, position, birthdate, nationality, contract_until, market_value) AS now_held,
         lag(now_held) OVER w AS held_before, row_number() OVER w AS place
  FROM seen WINDOW w AS (PARTITION BY player_id ORDER BY snapshot_id NULLS FIRST))
SELECT player_id, CAST(row_number() OVER v AS INT) AS version, team_id, player_name, position, birthdate, nationality,
       contract_until, market_value, valid_from, lead(valid_from) OVER v AS valid_to
FROM compared WHERE place = 1 OR held_before IS DISTINCT FROM now_held
WINDOW v AS (PARTITION BY player_id ORDER BY place)
