WITH s AS (
  SELECT to_team_id AS team_id, TRUE AS incoming, trans_fee FROM transfer_history WHERE to_team_id IS NOT NULL
  UNION ALL
  SELECT from_team_id, FALSE, trans_fee FROM transfer_history WHERE from_team_id IS NOT NULL
)
SELECT team_id, CAST(COUNT(*) FILTER (WHERE incoming) AS BIGINT) AS transfers_in,
       CAST(COUNT(*) FILTER (WHERE NOT incoming) AS BIGINT) AS transfers_out,
       CAST(COALESCE(SUM(trans_fee) FILTER (WHERE incoming), 0) AS DECIMAL(28,2)) AS fees_paid,
       CAST(COALESCE(SUM(trans_fee) FILTER (WHERE NOT incoming), 0) AS DECIMAL(28,2)) AS fees_received,
       CAST(COALESCE(SUM(trans_fee) FILTER (WHERE NOT incoming), 0)
            - COALESCE(SUM(trans_fee) FILTER (WHERE incoming), 0) AS DECIMAL(29,2)) AS net
FROM s GROUP BY team_id
