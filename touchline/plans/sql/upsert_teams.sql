WITH inc AS (
  SELECT * FROM {{ingest_team_feed}} AS parsed
  WHERE snapshot_id = 1
  QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY line_no DESC) = 1
)
SELECT team_id,team_name,founded_year,home_city,manager_name,stadium_name,stadium_capacity,country FROM teams WHERE team_id NOT IN (SELECT team_id FROM inc)
UNION ALL
SELECT team_id,team_name,founded_year,home_city,manager_name,stadium_name,stadium_capacity,country FROM inc
