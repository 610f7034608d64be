SELECT snapshot_id, line_no,
       CASE WHEN ("TeamID" IS NOT NULL AND regexp_replace("TeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("TeamID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("TeamID", '^\s+|\s+$', '', 'g') AS BIGINT) END AS team_id,
       CASE WHEN ("TeamName" IS NOT NULL AND regexp_replace("TeamName", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "TeamName" END AS team_name,
       CASE WHEN ("FoundedYear" IS NOT NULL AND regexp_replace("FoundedYear", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("FoundedYear", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("FoundedYear", '^\s+|\s+$', '', 'g') AS INTEGER) END AS founded_year,
       CASE WHEN ("HomeCity" IS NOT NULL AND regexp_replace("HomeCity", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "HomeCity" END AS home_city,
       CASE WHEN ("ManagerName" IS NOT NULL AND regexp_replace("ManagerName", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "ManagerName" END AS manager_name,
       CASE WHEN ("StadiumName" IS NOT NULL AND regexp_replace("StadiumName", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "StadiumName" END AS stadium_name,
       CASE WHEN ("StadiumCapacity" IS NOT NULL AND regexp_replace("StadiumCapacity", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("StadiumCapacity", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("StadiumCapacity", '^\s+|\s+$', '', 'g') AS INTEGER) END AS stadium_capacity,
       CASE WHEN ("Country" IS NOT NULL AND regexp_replace("Country", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "Country" END AS country
FROM team_feed
WHERE ("TeamID" IS NOT NULL AND regexp_replace("TeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))
  AND NOT (("TeamID" IS NOT NULL AND regexp_replace("TeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("TeamID" IS NOT NULL AND regexp_replace("TeamID", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("TeamID", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("TeamID", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL)
  AND NOT (("TeamName" IS NOT NULL AND regexp_replace("TeamName", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("TeamName" IS NOT NULL AND regexp_replace("TeamName", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "TeamName" END) IS NULL)
  AND NOT (("FoundedYear" IS NOT NULL AND regexp_replace("FoundedYear", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("FoundedYear" IS NOT NULL AND regexp_replace("FoundedYear", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("FoundedYear", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("FoundedYear", '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL)
  AND NOT (("HomeCity" IS NOT NULL AND regexp_replace("HomeCity", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("HomeCity" IS NOT NULL AND regexp_replace("HomeCity", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "HomeCity" END) IS NULL)
  AND NOT (("ManagerName" IS NOT NULL AND regexp_replace("ManagerName", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("ManagerName" IS NOT NULL AND regexp_replace("ManagerName", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "ManagerName" END) IS NULL)
  AND NOT (("StadiumName" IS NOT NULL AND regexp_replace("StadiumName", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("StadiumName" IS NOT NULL AND regexp_replace("StadiumName", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "StadiumName" END) IS NULL)
  AND NOT (("StadiumCapacity" IS NOT NULL AND regexp_replace("StadiumCapacity", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("StadiumCapacity" IS NOT NULL AND regexp_replace("StadiumCapacity", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND regexp_full_match(regexp_replace("StadiumCapacity", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("StadiumCapacity", '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL)
  AND NOT (("Country" IS NOT NULL AND regexp_replace("Country", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND (CASE WHEN ("Country" IS NOT NULL AND regexp_replace("Country", '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) THEN "Country" END) IS NULL)
