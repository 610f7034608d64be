with contracts as (
  select player_id, trans_id, to_team_id, trans_date as begins,
    (trans_date + to_years(contract_duration))::date as ends
  from transfer_history
  where player_id is not null and to_team_id is not null and trans_date is not null and contract_duration >= 1)
select a.player_id, a.trans_id as earlier_trans_id, b.trans_id as later_trans_id, b.begins as overlap_from,
  date_diff('day', b.begins, least(a.ends, b.ends))::int as overlap_days
from contracts a join contracts b
  on a.player_id = b.player_id and a.to_team_id <> b.to_team_id
  and (a.begins, a.trans_id) < (b.begins, b.trans_id) and b.begins < a.ends
