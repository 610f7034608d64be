WITH r AS (
  SELECT CAST(year(trans_date) AS INTEGER) AS year, trans_id, player_id, trans_fee,
         CAST(dense_rank() OVER (PARTITION BY year(trans_date) ORDER BY trans_fee DESC) AS INTEGER) AS fee_rank
  FROM transfer_history WHERE trans_fee IS NOT NULL AND trans_date IS NOT NULL
)
SELECT * FROM r WHERE fee_rank <= 3
