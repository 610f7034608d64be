SELECT t.*, 'Team has more than 11 players' AS reason
FROM teams t
WHERE t.team_id IN (SELECT team_id FROM players WHERE team_id IS NOT NULL
                    GROUP BY team_id HAVING COUNT(*) > 11)
