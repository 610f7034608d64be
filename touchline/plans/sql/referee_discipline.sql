WITH m AS (SELECT match_id, referee FROM match_results WHERE referee IS NOT NULL),
c AS (SELECT match_id, SUM(yellow_cards) AS y, SUM(red_cards) AS r FROM player_stats GROUP BY match_id)
SELECT m.referee, CAST(COUNT(*) AS BIGINT) AS matches, CAST(COALESCE(SUM(c.y), 0) AS BIGINT) AS yellow_cards,
       CAST(COALESCE(SUM(c.r), 0) AS BIGINT) AS red_cards,
       (COALESCE(SUM(c.y), 0) + COALESCE(SUM(c.r), 0)) / COUNT(*) AS cards_per_match
FROM m LEFT JOIN c ON m.match_id = c.match_id GROUP BY m.referee
