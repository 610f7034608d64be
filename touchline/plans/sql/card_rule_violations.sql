SELECT s.*, 'Red Cards greater than 1, should be 1' AS reason FROM player_stats s WHERE red_cards > 1
UNION ALL
SELECT s.*, 'Yellow Cards greater than 2, should be maximum 2' AS reason FROM player_stats s WHERE yellow_cards > 2
UNION ALL
SELECT s.*, 'If there are any yellow cards = 2, then player should have a red card' AS reason
FROM player_stats s WHERE yellow_cards = 2 AND red_cards IS DISTINCT FROM 1
