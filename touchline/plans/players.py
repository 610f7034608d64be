"""Player-level reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.dates import DEFAULT_AS_OF, as_date, completed_years
from touchline.operators.topk import top_with_ties
from touchline.sources.tables import read_table


def with_season(stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Stats rows with a known match, tagged with the calendar year of the match."""
    seasons = matches.select("match_id", F.year("match_date").cast("int").alias("season"))
    # Matches are few against the stats, so hashing them saves the memory that sorting the stats takes.
    return stats.join(seasons.hint("shuffle_hash"), on="match_id", how="inner")


def player_season_totals(stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Per player and season: appearances, goals, assists and minutes."""
    s = with_season(stats.filter(F.col("player_id").isNotNull()), matches)
    return s.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.sum("goals").cast("long").alias("goals"),
        F.sum("assists").cast("long").alias("assists"),
        F.sum("mins_played").cast("long").alias("minutes"))


def goals_per_90_leaders(stats: DataFrame, players: DataFrame, min_minutes: int = 900) -> DataFrame:
    """Players tied on the best goals per ninety minutes among regular players."""
    per_player = stats.filter(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.coalesce(F.sum("goals"), F.lit(0)).cast("long").alias("goals"),
        F.coalesce(F.sum("mins_played"), F.lit(0)).cast("long").alias("minutes"))
    qualified = (per_player.join(players.select("player_id", "player_name"), on="player_id", how="inner")
                 .filter(F.col("minutes") >= min_minutes)
                 .withColumn("goals_per_90", F.lit(90.0) * F.col("goals") / F.col("minutes")))
    return top_with_ties(qualified, "goals_per_90").select(
        "player_id", "player_name", "goals", "minutes", "goals_per_90")


def discipline_leaders(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Players tied on the most cards shown, from unrepaired stats."""
    per_player = stats.filter(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.coalesce(F.sum("yellow_cards"), F.lit(0)).cast("long").alias("yellow_cards"),
        F.coalesce(F.sum("red_cards"), F.lit(0)).cast("long").alias("red_cards"))
    totals = (per_player.join(players.select("player_id", "player_name"), on="player_id", how="inner")
              .withColumn("cards", F.col("yellow_cards") + F.col("red_cards")))
    return top_with_ties(totals, "cards").select("player_id", "player_name", "yellow_cards",
                                                 "red_cards", "cards")


def duplicate_appearances(stats: DataFrame) -> DataFrame:
    """(player, match) pairs reported on two or more stat rows, with their stat ids.

    Pairs are counted first (partial aggregation); only the repeated pairs'
    ids are gathered into lists.
    """
    s = stats.filter(F.col("player_id").isNotNull() & F.col("match_id").isNotNull())
    repeated = (s.groupBy("player_id", "match_id").agg(F.count(F.lit(1)).alias("n_rows"))
                .filter(F.col("n_rows") >= 2))
    ids = (s.join(repeated.select("player_id", "match_id"), on=["player_id", "match_id"], how="left_semi")
           .groupBy("player_id", "match_id")
           .agg(F.array_sort(F.collect_list("stat_id")).alias("stat_ids")))
    return repeated.join(ids, on=["player_id", "match_id"]).select("player_id", "match_id", "n_rows",
                                                                   "stat_ids")


def team_squad_value(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Per team: squad size and the total and average market value of its players."""
    per_team = players.filter(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("market_value").alias("_v"),
        F.sum("market_value").alias("_t"))
    joined = teams.select("team_id", "team_name").join(per_team, on="team_id", how="left")
    total = F.coalesce(F.col("_t"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    valued = F.coalesce(F.col("_v"), F.lit(0)).cast("long")
    return joined.select(
        "team_id", "team_name", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("players"),
        valued.alias("valued"), total.alias("total_value"),
        F.when(valued > 0, total.cast("double") / valued).alias("avg_value"))


def expiring_contracts(players: DataFrame, teams: DataFrame, as_of=DEFAULT_AS_OF,
                       days: int = 180) -> DataFrame:
    """Players whose contract ends within ``days`` after ``as_of`` (both ends included)."""
    start = as_date(as_of)
    ending = players.filter(F.col("contract_until").between(start, F.date_add(start, days)))
    return (ending.join(teams.select("team_id", "team_name"), on="team_id", how="left")
            .select("player_id", "player_name", "team_name", "contract_until", "market_value",
                    F.datediff(F.col("contract_until"), start).cast("int").alias("days_left")))


def position_age_profile(players: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Player count and age spread per exact position text."""
    aged = players.select("position", completed_years(F.col("birthdate"), as_date(as_of)).alias("age"))
    return aged.groupBy("position").agg(
        F.count(F.lit(1)).alias("players"), F.count("age").alias("with_age"),
        F.avg("age").alias("avg_age"), F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"))


def nationality_mix_by_team(players: DataFrame) -> DataFrame:
    """Per team: squad size, number of nationalities and the most common one."""
    p = players.filter(F.col("team_id").isNotNull())
    sizes = p.groupBy("team_id").agg(F.count(F.lit(1)).alias("players"),
                                     F.count_distinct("nationality").alias("nationalities"))
    per_nat = (p.filter(F.col("nationality").isNotNull())
               .groupBy("team_id", "nationality").agg(F.count(F.lit(1)).alias("n")))
    best = Window.partitionBy("team_id").orderBy(F.col("n").desc(), F.col("nationality").asc())
    top = (per_nat.withColumn("_rn", F.row_number().over(best)).filter(F.col("_rn") == 1)
           .select("team_id", F.col("nationality").alias("top_nationality"), F.col("n").alias("top_count")))
    return sizes.join(top, on="team_id", how="left").select(
        "team_id", "players", F.col("nationalities").cast("long"), "top_nationality",
        F.coalesce(F.col("top_count"), F.lit(0)).cast("long").alias("top_count"))


def team_name_conflicts(teams: DataFrame) -> DataFrame:
    """Team names held by more than one team id."""
    named = teams.filter(F.col("team_name").isNotNull())
    return (named.groupBy("team_name").agg(F.count_distinct("team_id").alias("n_teams"))
            .filter(F.col("n_teams") >= 2)
            .join(named.groupBy("team_name").agg(F.array_sort(F.collect_set("team_id")).alias("team_ids")),
                  on="team_name")
            .select("team_name", "team_ids", F.col("n_teams").cast("long")))


def player_season_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return player_season_totals(read_table(spark, root, "player_stats"), read_table(spark, root, "match_results"))


def goals_per_90_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    return goals_per_90_leaders(read_table(spark, root, "player_stats"), read_table(spark, root, "players"))


def discipline_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    return discipline_leaders(read_table(spark, root, "player_stats"), read_table(spark, root, "players"))


def duplicate_appearances_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_appearances(read_table(spark, root, "player_stats"))


def team_squad_value_job(spark: SparkSession, root: str) -> DataFrame:
    return team_squad_value(read_table(spark, root, "teams"), read_table(spark, root, "players"))


def expiring_contracts_job(spark: SparkSession, root: str) -> DataFrame:
    return expiring_contracts(read_table(spark, root, "players"), read_table(spark, root, "teams"))


def position_age_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return position_age_profile(read_table(spark, root, "players"))


def nationality_mix_by_team_job(spark: SparkSession, root: str) -> DataFrame:
    return nationality_mix_by_team(read_table(spark, root, "players"))


def team_name_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return team_name_conflicts(read_table(spark, root, "teams"))


def approx_distinct_players_by_season(stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimated distinct players appearing in each season (HyperLogLog++, 1% error)."""
    from touchline.operators.sketches import approx_distinct
    s = with_season(stats.filter(F.col("player_id").isNotNull()), matches)
    return approx_distinct(s, ["season"], "player_id", "approx_players")


def approx_market_value_quantiles(players: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of market value per exact position text."""
    from touchline.operators.sketches import approx_quantiles
    return approx_quantiles(players, ["position"], "market_value", [0.5, 0.9], ["p50", "p90"])


def frequent_scorers_approx(stats: DataFrame, share: float = 0.01) -> DataFrame:
    """Players who scored at least ``share`` of all goals."""
    from touchline.operators.sketches import heavy_hitters
    return heavy_hitters(stats, "player_id", "goals", share, "est_goals")


def stat_sample_by_season(stats: DataFrame, matches: DataFrame, fraction: float = 0.01,
                          seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of appearance rows with a known match, tagged by season."""
    from touchline.operators.sketches import hash_sample
    s = with_season(stats, matches)
    return s.filter(hash_sample(F.col("stat_id"), fraction, seed)).select(
        "stat_id", "player_id", "match_id", "goals", "assists", "yellow_cards", "red_cards",
        "mins_played", "season")


def approx_distinct_players_by_season_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_players_by_season(read_table(spark, root, "player_stats"),
                                             read_table(spark, root, "match_results"))


def approx_market_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_market_value_quantiles(read_table(spark, root, "players"))


def frequent_scorers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_scorers_approx(read_table(spark, root, "player_stats"))


def stat_sample_by_season_job(spark: SparkSession, root: str) -> DataFrame:
    return stat_sample_by_season(read_table(spark, root, "player_stats"),
                                 read_table(spark, root, "match_results"))
