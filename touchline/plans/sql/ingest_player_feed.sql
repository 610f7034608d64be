SELECT snapshot_id, line_no,
       CASE WHEN ("PlayerID" IS NOT NULL AND regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("PlayerID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS player_id,
       CASE WHEN ("TeamID" IS NOT NULL AND regexp_replace("TeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("TeamID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("TeamID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS team_id,
       CASE WHEN ("Name" IS NOT NULL AND regexp_replace("Name", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "Name" END AS player_name,
       CASE WHEN ("Position" IS NOT NULL AND regexp_replace("Position", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "Position" END AS position,
       CASE WHEN ("DateOfBirth" IS NOT NULL AND regexp_replace("DateOfBirth", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("DateOfBirth", '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(regexp_replace("DateOfBirth", '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS birthdate,
       CASE WHEN ("Nationality" IS NOT NULL AND regexp_replace("Nationality", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "Nationality" END AS nationality,
       CASE WHEN ("ContractUntil" IS NOT NULL AND regexp_replace("ContractUntil", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("ContractUntil", '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(regexp_replace("ContractUntil", '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS contract_until,
       CASE WHEN ("MarketValue" IS NOT NULL AND regexp_replace("MarketValue", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("MarketValue", '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(regexp_replace("MarketValue", '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS market_value
FROM player_feed
WHERE ("PlayerID" IS NOT NULL AND regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))
  AND NOT (("PlayerID" IS NOT NULL AND regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("PlayerID" IS NOT NULL AND regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("PlayerID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("PlayerID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("TeamID" IS NOT NULL AND regexp_replace("TeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("TeamID" IS NOT NULL AND regexp_replace("TeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("TeamID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("TeamID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("Name" IS NOT NULL AND regexp_replace("Name", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("Name" IS NOT NULL AND regexp_replace("Name", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "Name" END) IS NULL)
  AND NOT (("Position" IS NOT NULL AND regexp_replace("Position", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("Position" IS NOT NULL AND regexp_replace("Position", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "Position" END) IS NULL)
  AND NOT (("DateOfBirth" IS NOT NULL AND regexp_replace("DateOfBirth", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("DateOfBirth" IS NOT NULL AND regexp_replace("DateOfBirth", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("DateOfBirth", '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(regexp_replace("DateOfBirth", '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL)
  AND NOT (("Nationality" IS NOT NULL AND regexp_replace("Nationality", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("Nationality" IS NOT NULL AND regexp_replace("Nationality", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "Nationality" END) IS NULL)
  AND NOT (("ContractUntil" IS NOT NULL AND regexp_replace("ContractUntil", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("ContractUntil" IS NOT NULL AND regexp_replace("ContractUntil", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("ContractUntil", '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(regexp_replace("ContractUntil", '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL)
  AND NOT (("MarketValue" IS NOT NULL AND regexp_replace("MarketValue", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("MarketValue" IS NOT NULL AND regexp_replace("MarketValue", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("MarketValue", '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(regexp_replace("MarketValue", '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL)
