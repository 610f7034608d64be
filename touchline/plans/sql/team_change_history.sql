WITH inc AS (
  SELECT * FROM {{ingest_team_feed}} AS parsed
  WHERE snapshot_id = 1
  QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY line_no DESC) = 1
)
SELECT t.*, CASE WHEN i.team_id IS NULL THEN 'Deleted' ELSE 'Updated' END AS operation,
       (SELECT MAX(snapshot_ts) FROM team_feed WHERE snapshot_id = 1) AS change_time
FROM teams t LEFT JOIN inc i ON t.team_id = i.team_id
WHERE i.team_id IS NULL
   OR (t.team_name, t.founded_year, t.home_city, t.manager_name, t.stadium_name, t.stadium_capacity, t.country)
      IS DISTINCT FROM (i.team_name, i.founded_year, i.home_city, i.manager_name, i.stadium_name, i.stadium_capacity, i.country)
