WITH shown AS (
  SELECT m.referee, year(m.match_date) AS season, COUNT(DISTINCT m.match_id) AS matches,
         COALESCE(SUM(s.yellow_cards), 0) AS yellow_cards, COALESCE(SUM(s.red_cards), 0) AS red_cards
  FROM match_results m LEFT JOIN player_stats s ON s.match_id = m.match_id
  WHERE m.referee IS NOT NULL GROUP BY ALL)
SELECT a.referee, CAST(a.season AS INT) AS season, a.matches, CAST(a.yellow_cards AS BIGINT) AS yellow_cards,
       CAST(a.red_cards AS BIGINT) AS red_cards, (a.yellow_cards + a.red_cards) / a.matches AS cards_per_match,
       (SELECT arg_max((b.yellow_cards + b.red_cards) / b.matches, b.season) FROM shown b
        WHERE b.referee = a.referee AND b.season < a.season) AS previous_cards_per_match
FROM shown a
