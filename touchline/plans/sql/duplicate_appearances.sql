SELECT player_id, match_id, CAST(COUNT(*) AS BIGINT) AS n_rows, list_sort(list(stat_id)) AS stat_ids
FROM player_stats WHERE player_id IS NOT NULL AND match_id IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 2
