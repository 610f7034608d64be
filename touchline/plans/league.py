"""Match-based reports: standings, records, form, runs and trends.

A *counted* match has both scores and two different team ids.  Team-level
reports first turn each counted match into its two team results (one
``explode`` in a single scan), then aggregate by team with map-side partial
aggregation, so a team or referee holding a large share of the matches
costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.topk import top_with_ties
from touchline.sources.tables import read_table


def counted(matches: DataFrame) -> DataFrame:
    """Matches that count for standings: both scores known, two different teams."""
    return matches.filter(F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull()
                          & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
                          & (F.col("home_team_id") != F.col("away_team_id")))


def team_results(matches: DataFrame) -> DataFrame:
    """One row per (counted match, side): team_id, goals_for, goals_against, result letter."""
    sides = F.explode(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team_score").alias("goals_for"),
                 F.col("away_team_score").alias("goals_against")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team_score").alias("goals_for"),
                 F.col("home_team_score").alias("goals_against"))))
    rows = counted(matches).select("match_id", "match_date", sides.alias("s")).select(
        "match_id", "match_date", "s.team_id", "s.goals_for", "s.goals_against")
    result = (F.when(F.col("goals_for") > F.col("goals_against"), F.lit("W"))
              .when(F.col("goals_for") == F.col("goals_against"), F.lit("D")).otherwise(F.lit("L")))
    return rows.withColumn("result", result)


def _record_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("played"),
            F.count_if(F.col("result") == "W").alias("won"),
            F.count_if(F.col("result") == "D").alias("drawn"),
            F.count_if(F.col("result") == "L").alias("lost"),
            F.sum("goals_for").cast("long").alias("goals_for"),
            F.sum("goals_against").cast("long").alias("goals_against")]


def league_table(matches: DataFrame) -> DataFrame:
    """Season standings per team with competition ranking (1, 2, 2, 4)."""
    per_team = (team_results(matches).withColumn("season", F.year("match_date"))
                .groupBy("season", "team_id").agg(*_record_aggs())
                .withColumn("points", (F.col("won") * 3 + F.col("drawn")).cast("long")))
    order = Window.partitionBy("season").orderBy(
        F.col("points").desc(), (F.col("goals_for") - F.col("goals_against")).desc(),
        F.col("goals_for").desc())
    return per_team.select(
        "season", "team_id", "played", F.col("won").cast("long"), F.col("drawn").cast("long"),
        F.col("lost").cast("long"), "goals_for", "goals_against", "points",
        F.rank().over(order).cast("int").alias("position"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every pair of teams that met, written with team_a < team_b."""
    m = counted(matches)
    a = F.least("home_team_id", "away_team_id")
    a_goals = F.when(F.col("home_team_id") == a, F.col("home_team_score")).otherwise(F.col("away_team_score"))
    b_goals = F.when(F.col("home_team_id") == a, F.col("away_team_score")).otherwise(F.col("home_team_score"))
    pairs = m.select(a.alias("team_a"), F.greatest("home_team_id", "away_team_id").alias("team_b"),
                     a_goals.alias("ga"), b_goals.alias("gb"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).cast("long").alias("team_a_wins"),
        F.count_if(F.col("gb") > F.col("ga")).cast("long").alias("team_b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).cast("long").alias("draws"))


def biggest_wins(matches: DataFrame) -> DataFrame:
    """All matches (self-matches included) tied on the largest winning margin."""
    scored = matches.filter(F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull()) \
        .withColumn("margin", F.abs(F.col("home_team_score") - F.col("away_team_score")).cast("int"))
    return top_with_ties(scored, "margin").select(
        "match_id", "match_date", "home_team_id", "away_team_id", "home_team_score", "away_team_score",
        "margin")


def scoreline_frequency(matches: DataFrame) -> DataFrame:
    """How often each final score occurs, with its share of all scored matches."""
    scored = matches.filter(F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull())
    total = scored.agg(F.count(F.lit(1))).scalar()
    return (scored.groupBy("home_team_score", "away_team_score").agg(F.count(F.lit(1)).alias("matches"))
            .withColumn("share", F.col("matches") / total))


def home_advantage_by_country(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Shares of home wins, draws and away wins by the home team's stored country."""
    m = counted(matches).select(F.col("home_team_id").alias("team_id"), "home_team_score", "away_team_score")
    per_team = m.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("home_team_score") > F.col("away_team_score")).alias("hw"),
        F.count_if(F.col("home_team_score") == F.col("away_team_score")).alias("d"),
        F.count_if(F.col("home_team_score") < F.col("away_team_score")).alias("aw"))
    by_country = (per_team.join(teams.select("team_id", "country"), on="team_id", how="inner")
                  .groupBy("country").agg(F.sum("n").alias("matches"), F.sum("hw").alias("hw"),
                                          F.sum("d").alias("d"), F.sum("aw").alias("aw")))
    return by_country.select(
        "country", F.col("matches").cast("long"),
        (F.col("hw") / F.col("matches")).alias("home_win_share"),
        (F.col("d") / F.col("matches")).alias("draw_share"),
        (F.col("aw") / F.col("matches")).alias("away_win_share"))


def team_form_last5(matches: DataFrame) -> DataFrame:
    """Each team's last five counted results, oldest first, as a W/D/L string.

    The ``row_number() <= 5`` filter lets Spark apply a per-partition group
    limit before the shuffle, so a team with many matches ships five rows
    per map task instead of all of them.
    """
    r = team_results(matches)
    latest = Window.partitionBy("team_id").orderBy(F.col("match_date").desc(), F.col("match_id").desc())
    last5 = r.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") <= 5)
    agg = last5.groupBy("team_id").agg(
        F.array_sort(F.collect_list(F.struct("match_date", "match_id", "result"))).alias("_seq"),
        F.max("match_date").alias("last_match_date"))
    return agg.select("team_id", F.array_join(F.transform("_seq", lambda x: x["result"]), "").alias("form"),
                      "last_match_date")


def longest_unbeaten_run(matches: DataFrame) -> DataFrame:
    """Each team's longest stretch of consecutive counted matches without a defeat.

    Gaps and islands: within a team's ordered matches, the running number of
    losses so far is constant along an unbeaten stretch, so it labels the
    run; runs are then plain aggregates.  Ties keep the earliest run.

    Losses are counted within a team's month and carried over its months, so no
    task orders a team's whole history.  Matches without a date come first.
    """
    lost = F.col("result") == "L"
    r = team_results(matches).withColumn("_month", F.coalesce(F.trunc("match_date", "month"), F.lit("0001-01-01").cast("date")))
    in_month = Window.partitionBy("team_id", "_month").orderBy("match_date", "match_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("team_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (r.groupBy("team_id", "_month").agg(F.count_if(lost).alias("_n"))
               .select("team_id", "_month", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    labelled = (r.withColumn("_losses", F.count_if(lost).over(in_month)).join(carried, ["team_id", "_month"])
                .withColumn("_losses", F.col("_losses") + F.col("_before")))
    at = F.when(~lost, F.struct("match_date", "match_id"))
    runs = labelled.groupBy("team_id", "_losses").agg(
        F.count_if(~lost).alias("_len"), F.min(at).alias("_first"), F.max(at).alias("_last"))
    longest = runs.groupBy("team_id").agg(F.min(F.struct((-F.col("_len")).alias("_neg"), "_first", "_last")).alias("_r"))
    return longest.select("team_id", (-F.col("_r._neg")).cast("int").alias("longest_run"),
                          F.col("_r._first.match_date").alias("run_start"),
                          F.col("_r._last.match_date").alias("run_end"))


def monthly_goal_trend(matches: DataFrame) -> DataFrame:
    """Goals per calendar month over matches with both scores."""
    scored = matches.filter(F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull())
    return (scored.groupBy(F.trunc("match_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.sum(F.col("home_team_score") + F.col("away_team_score")).cast("long").alias("goals"))
            .withColumn("goals_per_match", F.col("goals") / F.col("matches")))


def referee_discipline(matches: DataFrame, stats: DataFrame) -> DataFrame:
    """Per referee: matches officiated, cards shown in them (unrepaired), cards per match."""
    cards_per_match = stats.filter(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        F.sum("yellow_cards").alias("_y"), F.sum("red_cards").alias("_r"))
    refs = matches.filter(F.col("referee").isNotNull()).select("match_id", "referee")
    per_ref = (refs.join(cards_per_match, on="match_id", how="left")
               .groupBy("referee").agg(F.count(F.lit(1)).alias("matches"),
                                       F.coalesce(F.sum("_y"), F.lit(0)).cast("long").alias("yellow_cards"),
                                       F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("red_cards")))
    return per_ref.withColumn("cards_per_match",
                              (F.col("yellow_cards") + F.col("red_cards")) / F.col("matches"))


def referee_card_trend(matches: DataFrame, stats: DataFrame) -> DataFrame:
    """Cards per match of each referee and season, beside the referee's latest earlier season.

    Matches without a date form the season null, which neither has nor is a previous season.
    """
    cards = stats.where("match_id is not null").groupBy("match_id").agg(
        F.sum("yellow_cards").alias("yellow_cards"), F.sum("red_cards").alias("red_cards"))
    officiated = matches.where("referee is not null").select("match_id", "referee", F.year("match_date").alias("season"))
    totals = officiated.join(cards, "match_id", "left").groupBy("referee", "season").agg(
        F.count(F.lit(1)).alias("matches"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("yellow_cards", "red_cards")])
    seasons = Window.partitionBy("referee", F.col("season").isNull()).orderBy("season")
    return (totals.withColumn("cards_per_match", (F.col("yellow_cards") + F.col("red_cards")) / F.col("matches"))
            .withColumn("previous_cards_per_match", F.lag("cards_per_match").over(seasons)))


def match_goal_surplus(matches: DataFrame, stats: DataFrame) -> DataFrame:
    """Matches whose players are credited with more goals than the score holds."""
    credited = stats.where("match_id is not null").groupBy("match_id").agg(F.sum("goals").alias("player_goals"))
    scored = matches.select("match_id", (F.col("home_team_score") + F.col("away_team_score")).cast("long").alias("score_goals"))
    return (scored.where("score_goals is not null").join(credited, "match_id")
            .withColumn("surplus", F.col("player_goals") - F.col("score_goals")).where("surplus > 0")
            .select("match_id", "score_goals", "player_goals", "surplus"))


def team_goal_record(matches: DataFrame) -> DataFrame:
    """All-time goals for and against per team, with goal difference and clean sheets."""
    r = team_results(matches)
    agg = r.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.count_if(F.col("goals_against") == 0).cast("long").alias("clean_sheets"))
    return agg.select("team_id", "matches", "goals_for", "goals_against",
                      (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"), "clean_sheets")


def _matches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_results")


def league_table_job(spark: SparkSession, root: str) -> DataFrame:
    return league_table(_matches(spark, root))


def head_to_head_job(spark: SparkSession, root: str) -> DataFrame:
    return head_to_head(_matches(spark, root))


def biggest_wins_job(spark: SparkSession, root: str) -> DataFrame:
    return biggest_wins(_matches(spark, root))


def scoreline_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return scoreline_frequency(_matches(spark, root))


def home_advantage_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return home_advantage_by_country(_matches(spark, root), read_table(spark, root, "teams"))


def team_form_last5_job(spark: SparkSession, root: str) -> DataFrame:
    return team_form_last5(_matches(spark, root))


def longest_unbeaten_run_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_unbeaten_run(_matches(spark, root))


def monthly_goal_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_goal_trend(_matches(spark, root))


def referee_discipline_job(spark: SparkSession, root: str) -> DataFrame:
    return referee_discipline(_matches(spark, root), read_table(spark, root, "player_stats"))


def team_goal_record_job(spark: SparkSession, root: str) -> DataFrame:
    return team_goal_record(_matches(spark, root))


def referee_home_bias(matches: DataFrame) -> DataFrame:
    """Per referee: counted matches and the shares of home wins, draws and away wins.

    Comparing a referee's home-win share with the league's shows officials
    whose results lean to one side; partial aggregation keeps referees who
    officiate a large share of matches cheap.
    """
    m = counted(matches).filter(F.col("referee").isNotNull())
    h, a = F.col("home_team_score"), F.col("away_team_score")
    agg = m.groupBy("referee").agg(F.count(F.lit(1)).alias("matches"), F.count_if(h > a).alias("_hw"),
                                   F.count_if(h == a).alias("_d"), F.count_if(h < a).alias("_aw"))
    return agg.select("referee", "matches", (F.col("_hw") / F.col("matches")).alias("home_win_share"),
                      (F.col("_d") / F.col("matches")).alias("draw_share"),
                      (F.col("_aw") / F.col("matches")).alias("away_win_share"))


def referee_home_bias_job(spark: SparkSession, root: str) -> DataFrame:
    return referee_home_bias(_matches(spark, root))


def referee_card_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return referee_card_trend(read_table(spark, root, "match_results"), read_table(spark, root, "player_stats"))


def match_goal_surplus_job(spark: SparkSession, root: str) -> DataFrame:
    return match_goal_surplus(read_table(spark, root, "match_results"), read_table(spark, root, "player_stats"))
