SELECT p.player_id, p.player_name, t.team_name, p.contract_until, p.market_value,
       CAST(p.contract_until - DATE '2025-01-20' AS INTEGER) AS days_left
FROM players p LEFT JOIN teams t ON p.team_id = t.team_id
WHERE p.contract_until BETWEEN DATE '2025-01-20' AND CAST(DATE '2025-01-20' + INTERVAL 180 DAY AS DATE)
