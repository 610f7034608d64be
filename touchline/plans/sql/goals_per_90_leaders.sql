WITH t AS (
  SELECT s.player_id, p.player_name, CAST(COALESCE(SUM(s.goals), 0) AS BIGINT) AS goals,
         CAST(COALESCE(SUM(s.mins_played), 0) AS BIGINT) AS minutes
  FROM player_stats s JOIN players p ON s.player_id = p.player_id GROUP BY 1, 2
), q AS (SELECT *, 90.0::DOUBLE * goals / minutes AS goals_per_90 FROM t WHERE minutes >= 900)
SELECT player_id, player_name, goals, minutes, goals_per_90 FROM q
WHERE goals_per_90 = (SELECT MAX(goals_per_90) FROM q)
