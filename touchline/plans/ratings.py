"""Team strength ratings that follow each season match by match."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.graph import connected_components
from touchline.plans.league import counted
from touchline.sources.tables import read_table

START = 1500.0
STEP = 20.0
RATINGS = "season int, team_id long, rating double, matches_rated long, last_match_date date"
ARROW_RATINGS = pa.schema([("season", pa.int32()), ("team_id", pa.int64()), ("rating", pa.float64()),
                           ("matches_rated", pa.int64()), ("last_match_date", pa.date32())])


def rate_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratings at the end of each season, from matches sorted by season and circle, then in playing order.

    Columns: season, circle, match_date, home_team_id, away_team_id and the home side's result (1, 0.5, 0).
    """
    season, circle, teams = None, None, {}

    def finished() -> pa.RecordBatch:
        rows = [{"season": season, "team_id": team, "rating": rating, "matches_rated": matches, "last_match_date": day}
                for team, (rating, matches, day) in teams.items()]
        return pa.RecordBatch.from_pylist(rows, ARROW_RATINGS)

    for batch in batches:
        for this_season, this_circle, day, home, away, result in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (this_season, this_circle) != (season, circle):
                yield finished()
                season, circle, teams = this_season, this_circle, {}
            home_rating, home_matches, _ = teams.get(home, (START, 0, None))
            away_rating, away_matches, _ = teams.get(away, (START, 0, None))
            gain = STEP * (result - 1 / (1 + 10 ** ((away_rating - home_rating) / 400)))
            teams[home] = home_rating + gain, home_matches + 1, day
            teams[away] = away_rating - gain, away_matches + 1, day
    yield finished()


def with_circles(played: DataFrame) -> DataFrame:
    """Add ``circle``, equal for matches of a season whose teams met, directly or through others."""
    def entrant(team: str) -> Column:
        return F.concat_ws(":", "season", team)

    meetings = played.select(entrant("home_team_id").alias("src"), entrant("away_team_id").alias("dst")).distinct()
    circles = connected_components(played.sparkSession, meetings.select(F.col("src").alias("id")), meetings)
    return (played.withColumn("id", entrant("home_team_id"))
            .join(circles.withColumnRenamed("label", "circle"), "id").drop("id"))


def elo_ratings_by_season(matches: DataFrame) -> DataFrame:
    """Elo rating of every team after each season; all start a season at 1500.

    Each update needs the ratings before it, but teams that never meet in a season, even through
    others, do not affect each other: each such circle is one sequence, and all run side by side.  Spark sorts the matches, on disk if need be; a task holds one rating for each team, never
    a circle's matches.  Counted matches without a date form a season of their own, null.
    """
    home, away = F.col("home_team_score"), F.col("away_team_score")
    played = counted(matches).select(
        F.year("match_date").alias("season"), "match_date", "match_id", "home_team_id", "away_team_id",
        F.when(home > away, 1.0).when(home == away, 0.5).otherwise(0.0).alias("result"))
    return (with_circles(played).repartition("season", "circle")
            .sortWithinPartitions("season", "circle", "match_date", "match_id")
            .select("season", "circle", "match_date", "home_team_id", "away_team_id", "result").mapInArrow(rate_in_order, RATINGS))


def elo_ratings_by_season_job(spark: SparkSession, root: str) -> DataFrame:
    return elo_ratings_by_season(read_table(spark, root, "match_results"))
