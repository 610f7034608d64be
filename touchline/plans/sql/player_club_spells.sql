WITH spells AS (
  SELECT player_id, trans_id, to_team_id AS team_id, trans_date AS from_date,
         lead(trans_date) OVER (PARTITION BY player_id ORDER BY trans_date, trans_id) AS to_date
  FROM transfer_history WHERE player_id IS NOT NULL AND trans_date IS NOT NULL),
placed AS (
  SELECT s.player_id, s.goals, s.assists, s.mins_played, t.trans_id
  FROM player_stats s JOIN match_results m ON m.match_id = s.match_id AND m.match_date IS NOT NULL
  LEFT JOIN spells t ON t.player_id = s.player_id AND t.from_date <= m.match_date
  WHERE s.player_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.stat_id ORDER BY t.from_date DESC NULLS LAST, t.trans_id DESC) = 1),
sums AS (
  SELECT player_id, trans_id, COUNT(*) AS appearances, SUM(goals) AS goals, SUM(assists) AS assists, SUM(mins_played) AS minutes
  FROM placed GROUP BY player_id, trans_id)
SELECT t.player_id, t.trans_id, t.team_id, t.from_date, t.to_date, COALESCE(appearances, 0) AS appearances,
       CAST(COALESCE(goals, 0) AS BIGINT) AS goals, CAST(COALESCE(assists, 0) AS BIGINT) AS assists,
       CAST(COALESCE(minutes, 0) AS BIGINT) AS minutes
FROM spells t LEFT JOIN sums USING (trans_id)
UNION ALL
SELECT player_id, NULL, NULL, NULL, (SELECT MIN(from_date) FROM spells t WHERE t.player_id = s.player_id), appearances,
       COALESCE(goals, 0), COALESCE(assists, 0), COALESCE(minutes, 0)
FROM sums s WHERE trans_id IS NULL
