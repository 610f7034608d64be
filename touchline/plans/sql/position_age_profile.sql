WITH a AS (
  SELECT position,
         CAST(year(DATE '2025-01-20') - year(birthdate)
              - CASE WHEN (month(DATE '2025-01-20'), day(DATE '2025-01-20')) < (month(birthdate), day(birthdate))
                     THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM players
)
SELECT position, CAST(COUNT(*) AS BIGINT) AS players, CAST(COUNT(age) AS BIGINT) AS with_age,
       AVG(age) AS avg_age, MIN(age) AS min_age, MAX(age) AS max_age
FROM a GROUP BY position
