WITH r AS (
  SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END AS res,
         row_number() OVER (PARTITION BY team_id ORDER BY match_date DESC, match_id DESC) AS rn
  FROM {{counted_team_results}} AS tr
)
SELECT team_id, string_agg(res, '' ORDER BY match_date, match_id) AS form, MAX(match_date) AS last_match_date
FROM r WHERE rn <= 5 GROUP BY team_id
