SELECT player_id, list(to_team_id ORDER BY trans_date ASC NULLS LAST, trans_id) AS path,
       CAST(COUNT(*) AS BIGINT) AS transfers, MIN(trans_date) AS first_date, MAX(trans_date) AS last_date
FROM transfer_history WHERE player_id IS NOT NULL GROUP BY player_id
