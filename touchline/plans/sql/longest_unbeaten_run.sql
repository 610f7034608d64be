WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_date NULLS FIRST, match_id) AS rn
  FROM {{counted_team_results}} AS tr
), r AS (
  SELECT *, SUM(CASE WHEN goals_for < goals_against THEN 1 ELSE 0 END)
              OVER (PARTITION BY team_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS losses
  FROM o
), runs AS (
  SELECT team_id, losses, COUNT(*) AS len, MIN(rn) AS first_rn,
         first(match_date ORDER BY rn) AS run_start, first(match_date ORDER BY rn DESC) AS run_end
  FROM r WHERE goals_for >= goals_against GROUP BY team_id, losses
), best AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY len DESC, first_rn) AS rk FROM runs
)
SELECT t.team_id, CAST(COALESCE(b.len, 0) AS INTEGER) AS longest_run, b.run_start, b.run_end
FROM (SELECT DISTINCT team_id FROM r) t LEFT JOIN best b ON t.team_id = b.team_id AND b.rk = 1
