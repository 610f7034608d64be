WITH a AS (
  SELECT t.team_name,
         CAST(date_part('year', DATE '2025-01-20') - date_part('year', p.birthdate)
              - CASE WHEN (date_part('month', DATE '2025-01-20'), date_part('day', DATE '2025-01-20'))
                          < (date_part('month', p.birthdate), date_part('day', p.birthdate))
                     THEN 1 ELSE 0 END AS BIGINT) AS age
  FROM players p JOIN teams t ON p.team_id = t.team_id
), g AS (
  SELECT team_name, SUM(age) AS s, COUNT(age) AS c FROM a GROUP BY team_name
)
SELECT team_name,
       CASE WHEN c > 0 THEN
         CAST(CASE WHEN s < 0 THEN -((-s * 20 + c) // (2 * c)) ELSE (s * 20 + c) // (2 * c) END AS DOUBLE) / 10
       END AS average_age
FROM g
ORDER BY average_age DESC NULLS FIRST
