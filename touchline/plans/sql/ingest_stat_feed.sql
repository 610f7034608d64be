SELECT snapshot_id, line_no,
       CASE WHEN ("StatID" IS NOT NULL AND regexp_replace("StatID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("StatID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("StatID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS stat_id,
       CASE WHEN ("PlayerID" IS NOT NULL AND regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("PlayerID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS player_id,
       CASE WHEN ("MatchID" IS NOT NULL AND regexp_replace("MatchID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("MatchID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("MatchID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS match_id,
       CASE WHEN ("Goals" IS NOT NULL AND regexp_replace("Goals", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("Goals", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("Goals", '^\s+|\s+$', '', 'g') AS INTEGER) END AS goals,
       CASE WHEN ("Assists" IS NOT NULL AND regexp_replace("Assists", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("Assists", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("Assists", '^\s+|\s+$', '', 'g') AS INTEGER) END AS assists,
       CASE WHEN ("YellowCards" IS NOT NULL AND regexp_replace("YellowCards", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("YellowCards", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("YellowCards", '^\s+|\s+$', '', 'g') AS INTEGER) END AS yellow_cards,
       CASE WHEN ("RedCards" IS NOT NULL AND regexp_replace("RedCards", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("RedCards", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("RedCards", '^\s+|\s+$', '', 'g') AS INTEGER) END AS red_cards,
       CASE WHEN ("MinutesPlayed" IS NOT NULL AND regexp_replace("MinutesPlayed", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("MinutesPlayed", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("MinutesPlayed", '^\s+|\s+$', '', 'g') AS INTEGER) END AS mins_played
FROM stat_feed
WHERE ("StatID" IS NOT NULL AND regexp_replace("StatID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))
  AND NOT (("StatID" IS NOT NULL AND regexp_replace("StatID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("StatID" IS NOT NULL AND regexp_replace("StatID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("StatID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("StatID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("PlayerID" IS NOT NULL AND regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("PlayerID" IS NOT NULL AND regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("PlayerID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("MatchID" IS NOT NULL AND regexp_replace("MatchID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("MatchID" IS NOT NULL AND regexp_replace("MatchID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("MatchID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("MatchID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("Goals" IS NOT NULL AND regexp_replace("Goals", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("Goals" IS NOT NULL AND regexp_replace("Goals", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("Goals", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("Goals", '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL)
  AND NOT (("Assists" IS NOT NULL AND regexp_replace("Assists", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("Assists" IS NOT NULL AND regexp_replace("Assists", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("Assists", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("Assists", '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL)
  AND NOT (("YellowCards" IS NOT NULL AND regexp_replace("YellowCards", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("YellowCards" IS NOT NULL AND regexp_replace("YellowCards", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("YellowCards", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("YellowCards", '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL)
  AND NOT (("RedCards" IS NOT NULL AND regexp_replace("RedCards", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("RedCards" IS NOT NULL AND regexp_replace("RedCards", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("RedCards", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("RedCards", '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL)
  AND NOT (("MinutesPlayed" IS NOT NULL AND regexp_replace("MinutesPlayed", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("MinutesPlayed" IS NOT NULL AND regexp_replace("MinutesPlayed", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("MinutesPlayed", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("MinutesPlayed", '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL)
