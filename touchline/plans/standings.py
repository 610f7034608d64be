"""League standings after every round, to follow how a season was decided."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.league import counted
from touchline.sources.tables import read_table

TOTALS = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "points"]


def round_results(fixtures: DataFrame) -> DataFrame:
    """What each team did in each round of its league: a row for each league, season, round and team."""
    known = counted(fixtures).where("league_id is not null and season is not null and round is not null")
    sides = F.array(*[F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{own}_team_score").alias("scored"),
                               F.col(f"{other}_team_score").alias("conceded")) for own, other in (("home", "away"), ("away", "home"))])
    rows = known.select("league_id", "season", "round", F.inline(sides))
    won, drawn = (F.count_if(F.col("scored") > F.col("conceded")), F.count_if(F.col("scored") == F.col("conceded")))
    return rows.groupBy("league_id", "season", "round", "team_id").agg(
        F.count(F.lit(1)).alias("played"), won.alias("won"), drawn.alias("drawn"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("lost"), F.sum("scored").alias("goals_for"),
        F.sum("conceded").alias("goals_against"), (3 * won + drawn).alias("points"))


def standings_by_round(fixtures: DataFrame) -> DataFrame:
    """The table of every league after each round, with a row for every team of the season.

    A round counts with the lower ones whenever it was played.  Fixtures without a league, season,
    round, team or score, and teams that meet themselves, do not count.  Teams equal in points, goal
    difference and goals share a position.
    """
    results, season = round_results(fixtures), ["league_id", "season"]
    rounds, teams = (results.select(*season, column).distinct() for column in ("round", "team_id"))
    until = Window.partitionBy(*season, "team_id").orderBy("round")
    table = (rounds.join(teams, season).join(results, [*season, "round", "team_id"], "left")
             .select(*season, "round", "team_id", *[F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in TOTALS]))
    after = Window.partitionBy(*season, "round")
    order = after.orderBy(F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"))
    return table.select(*season, "round", "team_id", *TOTALS, F.rank().over(order).alias("position"),
                        (F.max("points").over(after) - F.col("points")).alias("points_behind"))


def league_standings_by_round(spark: SparkSession, root: str) -> DataFrame:
    return standings_by_round(read_table(spark, root, "league_fixtures"))
