WITH s AS (
  SELECT player_id, COUNT(*) AS n, SUM(goals) AS g, SUM(assists) AS a, SUM(mins_played) AS m,
         AVG(mins_played) AS avg_m, MAX(CASE WHEN goals >= 3 THEN 1 ELSE 0 END) AS hat
  FROM player_stats WHERE player_id IS NOT NULL GROUP BY player_id
)
SELECT p.player_id,
       CAST(COALESCE(s.g, 0) AS BIGINT) AS TotalGoals,
       CAST(COALESCE(s.a, 0) AS BIGINT) AS TotalAssists,
       CAST(COALESCE(s.m, 0) AS BIGINT) AS TotalMinutesPlayed,
       CASE WHEN s.n IS NULL THEN 0.0 ELSE s.avg_m END AS AverageMinutesPlayed,
       CAST(CASE WHEN COALESCE(s.m, 0) > 300 THEN 1 ELSE 0 END AS INTEGER) AS PlayedOver300Min,
       CAST(COALESCE(s.hat, 0) AS INTEGER) AS Scored3PlusGoalsInMatch,
       CASE WHEN s.n IS NULL THEN '0'
            ELSE CAST(COALESCE(s.m, 0) // 90 AS VARCHAR) || ' match ' || CAST(COALESCE(s.m, 0) % 90 AS VARCHAR) || ' mins'
       END AS EstimatedMatchesPlayed,
       CAST(CASE WHEN p.birthdate IS NOT NULL
                  AND (DATE '2025-01-20' - p.birthdate) BETWEEN 9125 AND 10950 THEN 1 ELSE 0 END AS INTEGER) AS AgeBetween25And30
FROM players p LEFT JOIN s ON p.player_id = s.player_id
