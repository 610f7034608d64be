SELECT f.country AS from_country, t.country AS to_country, CAST(COUNT(*) AS BIGINT) AS transfers,
       CAST(COALESCE(SUM(x.trans_fee), 0) AS DECIMAL(28,2)) AS total_fee
FROM transfer_history x
LEFT JOIN teams f ON x.from_team_id = f.team_id
LEFT JOIN teams t ON x.to_team_id = t.team_id
GROUP BY 1, 2
