WITH tr AS (
  SELECT x.player_id,
         MAX(CASE WHEN t.country = 'France' THEN 1 ELSE 0 END) AS to_fr,
         MIN(CASE WHEN t.country = 'France' THEN x.trans_date END) AS fr_date,
         MAX(CASE WHEN t.country = 'Italy' THEN 1 ELSE 0 END) AS to_it,
         MIN(CASE WHEN t.country = 'Italy' THEN x.trans_date END) AS it_date
  FROM transfer_history x JOIN teams t ON x.to_team_id = t.team_id
  GROUP BY x.player_id
)
SELECT p.player_id,
       CAST(CASE WHEN COALESCE(tr.to_fr, 0) = 1 OR c.country = 'France' THEN 1 ELSE 0 END AS INTEGER) AS PlayedInFrance,
       tr.fr_date AS DateJoinedFrenchTeam,
       CAST(CASE WHEN COALESCE(tr.to_it, 0) = 1 OR c.country = 'Italy' THEN 1 ELSE 0 END AS INTEGER) AS PlayedInItaly,
       tr.it_date AS DateJoinedItalianTeam
FROM players p
LEFT JOIN tr ON p.player_id = tr.player_id
LEFT JOIN teams c ON p.team_id = c.team_id
