with sides as (
  select league_id, season, round, unnest([
    {'team': home_team_id, 'f': home_team_score, 'a': away_team_score},
    {'team': away_team_id, 'f': away_team_score, 'a': home_team_score}]) as s
  from league_fixtures
  where league_id is not null and season is not null and round is not null and home_team_score is not null
    and away_team_score is not null and home_team_id <> away_team_id),
grid as (
  select r.league_id, r.season, r.round, t.team
  from (select distinct league_id, season, round from sides) r
  join (select distinct league_id, season, s.team as team from sides) t using (league_id, season)),
totals as (
  select g.league_id, g.season, g.round, g.team as team_id, count(s.s) as played,
    count(*) filter (s.s.f > s.s.a) as won, count(*) filter (s.s.f = s.s.a) as drawn, count(*) filter (s.s.f < s.s.a) as lost,
    coalesce(sum(s.s.f), 0)::bigint as goals_for, coalesce(sum(s.s.a), 0)::bigint as goals_against
  from grid g left join sides s
    on s.league_id = g.league_id and s.season = g.season and s.s.team = g.team and s.round <= g.round
  group by all)
select *, 3 * won + drawn as points,
  rank() over (partition by league_id, season, round
               order by 3 * won + drawn desc, goals_for - goals_against desc, goals_for desc)::int as position,
  max(3 * won + drawn) over (partition by league_id, season, round) - (3 * won + drawn) as points_behind
from totals
