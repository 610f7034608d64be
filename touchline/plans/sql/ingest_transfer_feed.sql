SELECT snapshot_id, line_no,
       CASE WHEN ("TransferID" IS NOT NULL AND regexp_replace("TransferID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("TransferID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("TransferID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS trans_id,
       CASE WHEN ("PlayerID" IS NOT NULL AND regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("PlayerID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS player_id,
       CASE WHEN ("FromTeamID" IS NOT NULL AND regexp_replace("FromTeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("FromTeamID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("FromTeamID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS from_team_id,
       CASE WHEN ("ToTeamID" IS NOT NULL AND regexp_replace("ToTeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("ToTeamID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("ToTeamID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS to_team_id,
       CASE WHEN ("TransferDate" IS NOT NULL AND regexp_replace("TransferDate", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("TransferDate", '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(regexp_replace("TransferDate", '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS trans_date,
       CASE WHEN ("TransferFee" IS NOT NULL AND regexp_replace("TransferFee", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("TransferFee", '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(regexp_replace("TransferFee", '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS trans_fee,
       CASE WHEN ("ContractDuration" IS NOT NULL AND regexp_replace("ContractDuration", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("ContractDuration", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("ContractDuration", '^\s+|\s+$', '', 'g') AS INTEGER) END AS contract_duration
FROM transfer_feed
WHERE ("TransferID" IS NOT NULL AND regexp_replace("TransferID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))
  AND NOT (("TransferID" IS NOT NULL AND regexp_replace("TransferID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("TransferID" IS NOT NULL AND regexp_replace("TransferID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("TransferID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("TransferID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("PlayerID" IS NOT NULL AND regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("PlayerID" IS NOT NULL AND regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("PlayerID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("FromTeamID" IS NOT NULL AND regexp_replace("FromTeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("FromTeamID" IS NOT NULL AND regexp_replace("FromTeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("FromTeamID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("FromTeamID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("ToTeamID" IS NOT NULL AND regexp_replace("ToTeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("ToTeamID" IS NOT NULL AND regexp_replace("ToTeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("ToTeamID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("ToTeamID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("TransferDate" IS NOT NULL AND regexp_replace("TransferDate", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("TransferDate" IS NOT NULL AND regexp_replace("TransferDate", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("TransferDate", '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(regexp_replace("TransferDate", '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL)
  AND NOT (("TransferFee" IS NOT NULL AND regexp_replace("TransferFee", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("TransferFee" IS NOT NULL AND regexp_replace("TransferFee", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("TransferFee", '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(regexp_replace("TransferFee", '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL)
  AND NOT (("ContractDuration" IS NOT NULL AND regexp_replace("ContractDuration", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("ContractDuration" IS NOT NULL AND regexp_replace("ContractDuration", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("ContractDuration", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("ContractDuration", '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL)
