SELECT snapshot_id, line_no,
       CASE WHEN ("MatchID" IS NOT NULL AND regexp_replace("MatchID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("MatchID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("MatchID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS match_id,
       CASE WHEN ("Date" IS NOT NULL AND regexp_replace("Date", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS match_date,
       CASE WHEN ("HomeTeamID" IS NOT NULL AND regexp_replace("HomeTeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("HomeTeamID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("HomeTeamID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS home_team_id,
       CASE WHEN ("AwayTeamID" IS NOT NULL AND regexp_replace("AwayTeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("AwayTeamID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("AwayTeamID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS away_team_id,
       CASE WHEN ("HomeTeamScore" IS NOT NULL AND regexp_replace("HomeTeamScore", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("HomeTeamScore", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("HomeTeamScore", '^\s+|\s+$', '', 'g') AS INTEGER) END AS home_team_score,
       CASE WHEN ("AwayTeamScore" IS NOT NULL AND regexp_replace("AwayTeamScore", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("AwayTeamScore", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("AwayTeamScore", '^\s+|\s+$', '', 'g') AS INTEGER) END AS away_team_score,
       CASE WHEN ("Stadium" IS NOT NULL AND regexp_replace("Stadium", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "Stadium" END AS stadium,
       CASE WHEN ("Referee" IS NOT NULL AND regexp_replace("Referee", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "Referee" END AS referee
FROM match_feed
WHERE ("MatchID" IS NOT NULL AND regexp_replace("MatchID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))
  AND NOT (("MatchID" IS NOT NULL AND regexp_replace("MatchID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("MatchID" IS NOT NULL AND regexp_replace("MatchID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("MatchID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("MatchID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("Date" IS NOT NULL AND regexp_replace("Date", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("Date" IS NOT NULL AND regexp_replace("Date", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL)
  AND NOT (("HomeTeamID" IS NOT NULL AND regexp_replace("HomeTeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("HomeTeamID" IS NOT NULL AND regexp_replace("HomeTeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("HomeTeamID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("HomeTeamID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("AwayTeamID" IS NOT NULL AND regexp_replace("AwayTeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("AwayTeamID" IS NOT NULL AND regexp_replace("AwayTeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("AwayTeamID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("AwayTeamID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("HomeTeamScore" IS NOT NULL AND regexp_replace("HomeTeamScore", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("HomeTeamScore" IS NOT NULL AND regexp_replace("HomeTeamScore", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("HomeTeamScore", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("HomeTeamScore", '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL)
  AND NOT (("AwayTeamScore" IS NOT NULL AND regexp_replace("AwayTeamScore", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("AwayTeamScore" IS NOT NULL AND regexp_replace("AwayTeamScore", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("AwayTeamScore", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("AwayTeamScore", '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL)
  AND NOT (("Stadium" IS NOT NULL AND regexp_replace("Stadium", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("Stadium" IS NOT NULL AND regexp_replace("Stadium", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "Stadium" END) IS NULL)
  AND NOT (("Referee" IS NOT NULL AND regexp_replace("Referee", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("Referee" IS NOT NULL AND regexp_replace("Referee", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "Referee" END) IS NULL)
