import datetime as dt
from collections import defaultdict

import pytest

from tests.helpers import assert_same_rows, rows_of
from touchline.plans import analytics, history, published, quarantine, ratings
from touchline.plans.reference_sql import statement
from touchline.schemas import MATCHES, PLAYERS, STATS, TRANSFERS


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_released_rows_match_sql_and_join_their_tables(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    found = quarantine.release(spark, root, str(tmp_path))
    assert_same_rows(found, root, statement("release_quarantined_rows"))
    released = found.where("released and source_table = 'player_stats'").count()
    table = spark.read.parquet(f"{tmp_path}/player_stats")
    assert table.where("player_known and quarantined").count() == released
    assert table.where("not player_known and not quarantined").isEmpty()
    # Only players that weren't stored from the start are sent to the rows.
    late = spark.read.parquet(f"{tmp_path}/late_players")
    assert late.join(spark.read.parquet(f"{root}/players.parquet"), "player_id").isEmpty() and not late.isEmpty()


def test_ratings_equal_a_plain_loop(spark, sf001):
    matches = spark.read.parquet(f"{sf001}/match_results.parquet").collect()
    counted = [m for m in matches if None not in (m.home_team_score, m.away_team_score, m.home_team_id, m.away_team_id)
               and m.home_team_id != m.away_team_id]
    rating, played = defaultdict(lambda: 1500.0), defaultdict(int)
    for m in sorted(counted, key=lambda m: (m.match_date or dt.date.min, m.match_id)):
        season = m.match_date and m.match_date.year
        home, away = (season, m.home_team_id), (season, m.away_team_id)
        result = (m.home_team_score > m.away_team_score) + (m.home_team_score == m.away_team_score) / 2
        change = 20 * (result - 1 / (1 + 10 ** ((rating[away] - rating[home]) / 400)))
        rating[home], rating[away] = rating[home] + change, rating[away] - change
        played[home] += 1
        played[away] += 1
    found = {(r.season, r.team_id): r for r in ratings.elo_ratings_by_season_job(spark, sf001).collect()}
    assert found.keys() == rating.keys()
    assert all(abs(found[k].rating - rating[k]) < 1e-6 and found[k].matches_rated == played[k] for k in found)


def test_ratings_of_undated_matches_stand_alone(spark):
    day = dt.date(2024, 5, 1)
    rows = [(1, None, 1, 2, 1, 0, None, None), (2, day, 1, 2, 0, 0, None, None), (3, day, 1, 1, 5, 0, None, None)]
    found = ratings.elo_ratings_by_season(spark.createDataFrame(rows, MATCHES.schema))
    assert sorted(rows_of(found), key=str) == sorted([
        (None, 1, 1510.0, 1, None), (None, 2, 1490.0, 1, None),
        (2024, 1, 1500.0, 1, "2024-05-01"), (2024, 2, 1500.0, 1, "2024-05-01")], key=str)
    assert ratings.elo_ratings_by_season(spark.createDataFrame([], MATCHES.schema)).isEmpty()


def test_spells_take_matches_from_the_day_of_the_transfer(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    transfers = spark.createDataFrame([(7, 1, None, 10, days[1], None, None), (8, 1, 10, 20, days[1], None, None)], TRANSFERS.schema)
    matches = spark.createDataFrame([(i, day, 10, 20, 0, 0, None, None) for i, day in enumerate(days)], MATCHES.schema)
    stats = spark.createDataFrame([(i, 1, i % 3, 1, None, 0, 0, 90) for i in range(6)], STATS.schema)
    found = rows_of(history.player_club_spells(transfers, stats, matches))
    assert sorted(found, key=str) == sorted([
        (1, None, None, None, "2024-01-02", 2, 2, 0, 180),
        (1, 7, 10, "2024-01-02", "2024-01-02", 0, 0, 0, 0),
        (1, 8, 20, "2024-01-02", None, 4, 4, 0, 360)], key=str)


def test_reports_read_the_cleaned_tables(spark, odd):
    found = published.cleaned_table_reports(spark, odd).collect()
    assert {r.report for r in found} >= {"minutes_split", "team_wins", "team_average_age"}
    scorers = analytics.top_scorers(spark.table("cleaned_player_stats"), spark.table(f"cleaned_{PLAYERS.name}"))
    assert sorted(r.fields for r in found if r.report == "top_scorers") == sorted([str(v) for v in r] for r in scorers.collect())
    assert all(len(r.fields[1].split(".")[1]) == 2 for r in found if r.report == "team_average_age" and r.fields[1])


def test_teams_that_never_meet_are_rated_apart(spark):
    played = spark.createDataFrame([(2024, 1, 2), (2024, 3, 2), (2024, 4, 5), (2025, 1, 4), (None, 1, 2)],
                                   "season int, home_team_id long, away_team_id long")
    circles = {(row["season"], row["home_team_id"]): row["circle"] for row in ratings.with_circles(played).collect()}
    assert circles[2024, 1] == circles[2024, 3]
    assert len(set(circles.values())) == 4
