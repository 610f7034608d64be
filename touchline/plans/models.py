"""Learned models over the league tables, trained and scored with Spark ML.

Features are built with DataFrame operators (joins, aggregates, windows), the
estimators are MLlib's distributed ones, and scoring is a narrow transform,
so both training and prediction scale with the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.dates import DEFAULT_AS_OF, as_date, completed_years
from touchline.plans.league import counted
from touchline.plans.profile import player_totals
from touchline.sources.tables import read_table

SEED = 7
PRIOR_GAMES = 20


def market_value_model(players: DataFrame, stats: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimate market value of held-out players (id divisible by 5) from age, position and record.

    Gradient-boosted trees with absolute loss fit the conditional median,
    which is what mean absolute error rewards.
    """
    totals = player_totals(players, stats, as_of)
    data = (players.select("player_id", "position", "market_value",
                           completed_years(F.col("birthdate"), as_date(as_of)).alias("age"))
            .join(totals, on="player_id", how="left")
            .filter(F.col("market_value").isNotNull())
            .select("player_id", F.coalesce("position", F.lit("unknown")).alias("position"),
                    F.coalesce("age", F.lit(-1)).cast("double").alias("age"),
                    F.col("TotalGoals").cast("double").alias("goals"),
                    F.col("TotalAssists").cast("double").alias("assists"),
                    F.col("TotalMinutesPlayed").cast("double").alias("minutes"),
                    F.col("market_value").cast("double").alias("label")))
    held_out = F.pmod(F.col("player_id"), F.lit(5)) == 0
    train, test = data.filter(~held_out), data.filter(held_out)
    # A position counts by what its players are worth, drawn to the overall mean where they are few,
    # so any number of position texts is fine.
    mean = train.agg(F.avg("label")).first()[0] or 0.0
    worth = train.groupBy("position").agg(((F.sum("label") + 20 * mean) / (F.count(F.lit(1)) + 20)).alias("pos_worth"))
    train, test = (rows.join(worth, "position", "left").fillna(mean, ["pos_worth"]) for rows in (train, test))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["pos_worth", "age", "goals", "assists", "minutes"], outputCol="features"),
        GBTRegressor(lossType="absolute", maxIter=40, maxDepth=5, seed=SEED),
    ])
    model = pipe.fit(train)
    floor = train.agg(F.min(F.when(F.col("label") > 0, F.col("label")))).scalar()
    return model.transform(test).select(
        "player_id", F.greatest(F.col("prediction"), F.coalesce(floor, F.lit(1.0))).alias("predicted_value"))


def _team_form_features(matches: DataFrame) -> DataFrame:
    """Per (match, side): the team's record over its counted matches dated strictly earlier.

    Records are summed within a team's month and carried over its months, so no task orders a
    team's whole history.
    """
    sides = F.explode(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"),
                 F.col("home_team_score").alias("gf"), F.col("away_team_score").alias("ga")),
        F.struct(F.lit("away").alias("side"), F.col("away_team_id").alias("team_id"),
                 F.col("away_team_score").alias("gf"), F.col("home_team_score").alias("ga"))))
    rows = (counted(matches).filter(F.col("match_date").isNotNull())
            .select("match_id", "match_date", F.trunc("match_date", "month").alias("month"), sides.alias("s"))
            .select("match_id", "match_date", "month", "s.*"))
    record = {"n": F.count(F.lit(1)), "w": F.count_if(F.col("gf") > F.col("ga")),
              "d": F.count_if(F.col("gf") == F.col("ga")), "gd": F.coalesce(F.sum(F.col("gf") - F.col("ga")), F.lit(0))}
    earlier_months = Window.partitionBy("team_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("team_id", "month").agg(*[total.alias(name) for name, total in record.items()])
               .select("team_id", "month", *[F.coalesce(F.sum(name).over(earlier_months), F.lit(0)).alias("before_" + name)
                                             for name in record]))
    days = rows.groupBy("team_id", "month", "match_date").agg(*[total.alias(name) for name, total in record.items()])
    earlier_days = Window.partitionBy("team_id", "month").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    before = (days.select("team_id", "month", "match_date",
                          *[F.coalesce(F.sum(name).over(earlier_days), F.lit(0)).alias(name) for name in record])
              .join(carried, ["team_id", "month"])
              .select("team_id", "match_date", *[(F.col(name) + F.col("before_" + name)).alias(name) for name in record]))
    return rows.select("match_id", "side", "team_id", "match_date").join(before, ["team_id", "match_date"]).select("match_id", "side", *record)


def match_outcome_model(matches: DataFrame, cutoff: str = "2023-01-01") -> DataFrame:
    """Home win, draw and away win probabilities for counted matches on or after ``cutoff``.

    Features are each side's win rate, draw rate and goal difference per game
    over earlier matches; a multinomial logistic regression is trained on
    matches before the cutoff.
    """
    f = _team_form_features(matches)
    known = counted(matches).filter(F.col("match_date") < as_date(cutoff)).agg(
        F.count(F.lit(1)), F.avg((F.col("home_team_score") == F.col("away_team_score")).cast("double"))).first()
    draws = known[1] or 0.0
    # A short record says little: each side starts from PRIOR_GAMES average games.
    n = F.col("n") + PRIOR_GAMES
    per_side = f.select("match_id", "side", ((F.col("w") + PRIOR_GAMES * (1 - draws) / 2) / n).alias("wr"),
                        ((F.col("d") + PRIOR_GAMES * draws) / n).alias("dr"), (F.col("gd") / n).alias("gdr"))
    home = per_side.filter(F.col("side") == "home").drop("side")
    away = per_side.filter(F.col("side") == "away").drop("side")
    home = home.select("match_id", *[F.col(c).alias("h_" + c) for c in home.columns if c != "match_id"])
    away = away.select("match_id", *[F.col(c).alias("a_" + c) for c in away.columns if c != "match_id"])
    label = (F.when(F.col("home_team_score") > F.col("away_team_score"), 0.0)
             .when(F.col("home_team_score") == F.col("away_team_score"), 1.0).otherwise(2.0))
    data = (counted(matches).select("match_id", "match_date", label.alias("label"))
            .join(home, on="match_id", how="left").join(away, on="match_id", how="left").fillna(0.0))
    feats = [c for c in data.columns if c.startswith(("h_", "a_"))]
    cut = as_date(cutoff)
    train = data.filter(F.col("match_date") < cut)
    test = data.filter(F.col("match_date").isNull() | (F.col("match_date") >= cut))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(family="multinomial", regParam=0.01 + 100 / max(known[0], 1), elasticNetParam=0.0, maxIter=100),
    ])
    model = pipe.fit(train)
    p = vector_to_array("probability")
    scored = model.transform(test.filter(F.col("match_date") >= cut)).select("match_id", p.alias("p"))
    best = (F.when((F.col("p")[0] >= F.col("p")[1]) & (F.col("p")[0] >= F.col("p")[2]), F.lit("H"))
            .when(F.col("p")[1] >= F.col("p")[2], F.lit("D")).otherwise(F.lit("A")))
    return scored.select("match_id", F.col("p")[0].alias("p_home"), F.col("p")[1].alias("p_draw"),
                         F.col("p")[2].alias("p_away"), best.alias("predicted"))


def player_role_clusters(players: DataFrame, stats: DataFrame, k: int = 4,
                         min_minutes: int = 900) -> DataFrame:
    """Group regular players into ``k`` playing-style clusters from per-90 output (k-means)."""
    per = stats.filter(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c)
          for c in ("goals", "assists", "yellow_cards", "red_cards", "mins_played")])
    regular = per.join(players.select("player_id"), on="player_id", how="left_semi") \
        .filter(F.col("mins_played") >= min_minutes)
    cols = ["goals", "assists", "yellow_cards", "red_cards"]
    per90 = regular.select("player_id", *[(F.col(c) * 90.0 / F.col("mins_played")).alias(c + "_per90")
                                          for c in cols])
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[c + "_per90" for c in cols], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(per90)
    return model.transform(per90).select("player_id", F.col("cluster").cast("int"),
                                         *[c + "_per90" for c in cols])


def market_value_model_job(spark: SparkSession, root: str) -> DataFrame:
    return market_value_model(read_table(spark, root, "players"), read_table(spark, root, "player_stats"))


def match_outcome_model_job(spark: SparkSession, root: str) -> DataFrame:
    return match_outcome_model(read_table(spark, root, "match_results"))


def player_role_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return player_role_clusters(read_table(spark, root, "players"), read_table(spark, root, "player_stats"))
