WITH r AS (
  SELECT *, CASE WHEN red_cards > 1 THEN 1 ELSE red_cards END AS r1,
            CASE WHEN yellow_cards > 2 THEN 2 ELSE yellow_cards END AS y1
  FROM player_stats
)
SELECT stat_id, player_id, match_id, goals, assists, CAST(y1 AS INTEGER) AS yellow_cards,
       CAST(CASE WHEN y1 = 2 THEN 1 ELSE r1 END AS INTEGER) AS red_cards, mins_played
FROM r
