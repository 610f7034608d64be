WITH t AS (
  SELECT s.player_id, p.player_name, CAST(COALESCE(SUM(s.yellow_cards), 0) AS BIGINT) AS yellow_cards,
         CAST(COALESCE(SUM(s.red_cards), 0) AS BIGINT) AS red_cards
  FROM player_stats s JOIN players p ON s.player_id = p.player_id GROUP BY 1, 2
), c AS (SELECT *, yellow_cards + red_cards AS cards FROM t)
SELECT * FROM c WHERE cards = (SELECT MAX(cards) FROM c)
