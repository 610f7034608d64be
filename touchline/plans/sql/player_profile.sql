SELECT p.player_id, p.player_name, t.team_name, pt.TotalGoals, pt.TotalAssists, pt.AverageMinutesPlayed,
       pt.PlayedOver300Min, pt.AgeBetween25And30, pt.Scored3PlusGoalsInMatch, pt.EstimatedMatchesPlayed,
       ch.PlayedInFrance, ch.DateJoinedFrenchTeam, ch.PlayedInItaly, ch.DateJoinedItalianTeam
FROM players p
LEFT JOIN teams t ON p.team_id = t.team_id
JOIN {{player_totals}} AS pt ON pt.player_id = p.player_id
JOIN {{country_history}} AS ch ON ch.player_id = p.player_id
