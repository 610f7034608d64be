"""The eight league reports over the cleaned tables.

Each report aggregates the large table (stats or matches) by its own key
first, with map-side partial aggregation, and only then joins the much
smaller dimension, so the join moves one row per player or team rather than
one per appearance.  Top-1 reports keep every tie.  Team-side reports turn
the "home OR away" join into an explode of the distinct team ids of a match
followed by an equi-join, which plans as a hash join instead of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import DEFAULT_AS_OF, as_date, completed_years, round_ratio_half_up
from touchline.operators.topk import top_with_ties
from touchline.sources.tables import read_table


def _player_sums(stats: DataFrame, players: DataFrame, **sums: str) -> DataFrame:
    per_player = (stats.filter(F.col("player_id").isNotNull())
                  .groupBy("player_id")
                  .agg(*[F.sum(c).alias(name) for name, c in sums.items()]))
    return per_player.join(players.select("player_id", "player_name"), on="player_id", how="inner")


def top_scorers(stats: DataFrame, players: DataFrame) -> DataFrame:
    """All players tied on the most goals (stat rows of unknown players drop out)."""
    totals = _player_sums(stats, players, totalgoals="goals")
    return top_with_ties(totals, "totalgoals").select("player_id", "player_name", "totalgoals")


def top_contributors(stats: DataFrame, players: DataFrame) -> DataFrame:
    """All players tied on sum(goals) + sum(assists); null when either sum is null."""
    totals = _player_sums(stats, players, g="goals", a="assists") \
        .withColumn("totalcontributions", F.col("g") + F.col("a"))
    return top_with_ties(totals, "totalcontributions") \
        .select("player_id", "player_name", "totalcontributions")


def most_minutes(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Names and minutes of all players tied on the most minutes played."""
    totals = _player_sums(stats, players, totalminutes="mins_played")
    return top_with_ties(totals, "totalminutes").select("player_name", "totalminutes")


def player_minutes(players: DataFrame, stats: DataFrame) -> DataFrame:
    """Total minutes per players row; 0 when it has no stats or only nulls."""
    per_player = stats.groupBy("player_id").agg(F.sum("mins_played").alias("_m"))
    return (players.select("player_id").join(per_player, on="player_id", how="left")
            .select("player_id", F.coalesce(F.col("_m"), F.lit(0)).alias("minutes")))


def minutes_split(players: DataFrame, stats: DataFrame, threshold: int = 300) -> DataFrame:
    """Players over and not over ``threshold`` total minutes, with percentages."""
    m = player_minutes(players, stats)
    counts = m.agg(F.count_if(F.col("minutes") > threshold).alias("over300mins"),
                   F.count_if(F.col("minutes") <= threshold).alias("under300mins"),
                   F.count(F.lit(1)).alias("_n"))
    return counts.select(
        F.col("over300mins").cast("long"), F.col("under300mins").cast("long"),
        round_ratio_half_up(F.col("over300mins") * 100, F.col("_n"), 2).alias("over300minspercentage"),
        round_ratio_half_up(F.col("under300mins") * 100, F.col("_n"), 2).alias("under300minspercentage"))


def team_average_age(players: DataFrame, teams: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean completed age per team name, to one decimal, highest first (nulls first)."""
    ages = players.select("team_id", completed_years(F.col("birthdate"), as_date(as_of)).alias("age"))
    per_team = ages.groupBy("team_id").agg(F.sum("age").alias("_s"), F.count("age").alias("_c"))
    by_name = (per_team.join(teams.select("team_id", "team_name"), on="team_id", how="inner")
               .groupBy("team_name").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c")))
    return (by_name.select("team_name",
                           F.when(F.col("_c") > 0, round_ratio_half_up(F.col("_s"), F.col("_c"), 1))
                           .alias("average_age"))
            .orderBy(F.col("average_age").desc_nulls_first()))


def match_sides(matches: DataFrame) -> DataFrame:
    """One row per (match, distinct team id of the match), with both scores.

    A match whose home and away ids are equal yields one row.
    """
    return matches.select(
        "*", F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"))


def team_wins(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Home and away wins per team that played, most home wins first."""
    sides = match_sides(matches.select("home_team_id", "away_team_id",
                                       "home_team_score", "away_team_score"))
    home, away = F.col("home_team_score"), F.col("away_team_score")
    per_team = sides.groupBy("team_id").agg(
        F.count_if((F.col("team_id") == F.col("home_team_id")) & (home > away)).alias("totalhomewins"),
        F.count_if((F.col("team_id") == F.col("away_team_id")) & (away > home)).alias("totalawaywins"))
    return (per_team.join(teams.select("team_id", "team_name"), on="team_id", how="inner")
            .select("team_name", F.col("totalhomewins").cast("long"),
                    F.col("totalawaywins").cast("long"))
            .orderBy(F.col("totalhomewins").desc(), F.col("totalawaywins").desc()))


def top_transfers(transfers: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Transfers at the top fee (taken before any join), with player and both teams."""
    top = top_with_ties(transfers, "trans_fee")
    names = teams.select("team_id", "team_name")
    from_t = names.select(F.col("team_id").alias("from_team_id"),
                          F.col("team_id").alias("_from_id"), F.col("team_name").alias("from_team_name"))
    to_t = names.select(F.col("team_id").alias("to_team_id"),
                        F.col("team_id").alias("_to_id"), F.col("team_name").alias("to_team_name"))
    return (top.join(players.select("player_id", "player_name"), on="player_id", how="inner")
            .join(from_t, on="from_team_id", how="left")
            .join(to_t, on="to_team_id", how="left")
            .select("player_name", "trans_fee", F.col("_from_id").alias("from_team_id"),
                    "from_team_name", F.col("_to_id").alias("to_team_id"), "to_team_name")
            .orderBy(F.col("player_name").asc_nulls_last()))


def team_clean_sheets(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Matches without conceding, per team name, most first; 0-0 counts for both."""
    sides = match_sides(matches.select("home_team_id", "away_team_id",
                                       "home_team_score", "away_team_score"))
    clean = (((F.col("team_id") == F.col("home_team_id")) & (F.col("away_team_score") == 0))
             | ((F.col("team_id") == F.col("away_team_id")) & (F.col("home_team_score") == 0)))
    per_team = sides.groupBy("team_id").agg(F.count_if(clean).alias("_c"))
    return (per_team.join(teams.select("team_id", "team_name"), on="team_id", how="inner")
            .groupBy("team_name").agg(F.sum("_c").cast("long").alias("clean_sheets"))
            .orderBy(F.col("clean_sheets").desc()))


# Jobs over a folder of stored tables -------------------------------------------------------

def top_scorers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_scorers(read_table(spark, root, "player_stats"), read_table(spark, root, "players"))


def top_contributors_job(spark: SparkSession, root: str) -> DataFrame:
    return top_contributors(read_table(spark, root, "player_stats"), read_table(spark, root, "players"))


def most_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    return most_minutes(read_table(spark, root, "player_stats"), read_table(spark, root, "players"))


def minutes_split_job(spark: SparkSession, root: str) -> DataFrame:
    return minutes_split(read_table(spark, root, "players"), read_table(spark, root, "player_stats"))


def team_average_age_job(spark: SparkSession, root: str) -> DataFrame:
    return team_average_age(read_table(spark, root, "players"), read_table(spark, root, "teams"))


def team_wins_job(spark: SparkSession, root: str) -> DataFrame:
    return team_wins(read_table(spark, root, "match_results"), read_table(spark, root, "teams"))


def top_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_transfers(read_table(spark, root, "transfer_history"),
                         read_table(spark, root, "players"), read_table(spark, root, "teams"))


def team_clean_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    return team_clean_sheets(read_table(spark, root, "match_results"), read_table(spark, root, "teams"))
