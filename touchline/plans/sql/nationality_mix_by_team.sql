WITH n AS (
  SELECT team_id, nationality, COUNT(*) AS c,
         row_number() OVER (PARTITION BY team_id ORDER BY COUNT(*) DESC, nationality) AS rk
  FROM players WHERE team_id IS NOT NULL AND nationality IS NOT NULL GROUP BY 1, 2
)
SELECT p.team_id, CAST(COUNT(*) AS BIGINT) AS players, CAST(COUNT(DISTINCT p.nationality) AS BIGINT) AS nationalities,
       ANY_VALUE(n.nationality) AS top_nationality, CAST(COALESCE(ANY_VALUE(n.c), 0) AS BIGINT) AS top_count
FROM players p LEFT JOIN n ON p.team_id = n.team_id AND n.rk = 1
WHERE p.team_id IS NOT NULL GROUP BY p.team_id
