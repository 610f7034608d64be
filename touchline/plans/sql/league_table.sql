WITH r AS (SELECT * FROM {{counted_team_results}} AS tr),
g AS (
  SELECT CAST(year(match_date) AS INTEGER) AS season, team_id, CAST(COUNT(*) AS BIGINT) AS played,
         CAST(COUNT(*) FILTER (WHERE goals_for > goals_against) AS BIGINT) AS won,
         CAST(COUNT(*) FILTER (WHERE goals_for = goals_against) AS BIGINT) AS drawn,
         CAST(COUNT(*) FILTER (WHERE goals_for < goals_against) AS BIGINT) AS lost,
         CAST(SUM(goals_for) AS BIGINT) AS goals_for, CAST(SUM(goals_against) AS BIGINT) AS goals_against
  FROM r GROUP BY 1, 2
)
SELECT season, team_id, played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points,
       CAST(rank() OVER (PARTITION BY season ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC,
                         goals_for DESC) AS INTEGER) AS position
FROM g
