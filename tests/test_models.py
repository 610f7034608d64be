import math

from pyspark.sql import functions as F

from touchline.plans import models


def test_market_value_beats_training_median(spark, sf001):
    pred = models.market_value_model_job(spark, sf001)
    players = spark.read.parquet(f"{sf001}/players.parquet")
    labelled = players.filter(F.col("market_value").isNotNull())
    held = labelled.filter(F.pmod("player_id", F.lit(5)) == 0)
    assert pred.count() == held.count()
    joined = pred.join(held, "player_id")
    assert joined.filter(F.col("predicted_value") <= 0).count() == 0
    median = labelled.filter(F.pmod("player_id", F.lit(5)) != 0).agg(F.percentile("market_value", 0.5)).first()[0]
    mae = joined.agg(F.avg(F.abs(F.col("predicted_value") - F.col("market_value")))).first()[0]
    base = joined.agg(F.avg(F.abs(F.lit(float(median)) - F.col("market_value")))).first()[0]
    assert mae < base


def test_records_before_a_match_equal_a_plain_scan(spark, sf001):
    matches = spark.read.parquet(f"{sf001}/match_results.parquet")
    sides = {}
    for m in matches.collect():
        home, away = m.home_team_id, m.away_team_id
        if None not in (m.match_date, m.home_team_score, m.away_team_score, home, away) and home != away:
            goals = m.home_team_score - m.away_team_score
            sides.setdefault(home, []).append((m.match_date, goals, m.match_id, "home"))
            sides.setdefault(away, []).append((m.match_date, -goals, m.match_id, "away"))
    want = set()
    for played in sides.values():
        for day, _, match_id, side in played:
            earlier = [goals for date, goals, _, _ in played if date < day]
            want.add((match_id, side, len(earlier), sum(g > 0 for g in earlier), sum(g == 0 for g in earlier), sum(earlier)))
    assert set(map(tuple, models._team_form_features(matches).collect())) == want


def test_match_outcome_beats_base_rates(spark, sf001):
    pred = models.match_outcome_model_job(spark, sf001).collect()
    m = spark.read.parquet(f"{sf001}/match_results.parquet").collect()
    counted = [r for r in m if r.home_team_score is not None and r.away_team_score is not None
               and r.home_team_id is not None and r.away_team_id is not None
               and r.home_team_id != r.away_team_id and r.match_date is not None]
    label = {r.match_id: 0 if r.home_team_score > r.away_team_score else
             1 if r.home_team_score == r.away_team_score else 2 for r in counted}
    import datetime as dt
    cutoff = dt.date(2023, 1, 1)
    train = [label[r.match_id] for r in counted if r.match_date < cutoff]
    freq = [train.count(k) / len(train) for k in range(3)]
    test_ids = {r.match_id for r in counted if r.match_date >= cutoff}
    assert {p.match_id for p in pred} == test_ids
    ll = base = 0.0
    for p in pred:
        probs = [p.p_home, p.p_draw, p.p_away]
        assert all(0 <= x <= 1 for x in probs) and abs(sum(probs) - 1) < 1e-6
        assert p.predicted == "HDA"[probs.index(max(probs))]
        ll -= math.log(max(probs[label[p.match_id]], 1e-15))
        base -= math.log(freq[label[p.match_id]])
    assert ll <= base


def test_role_clusters_cover_regular_players(spark, sf001):
    clusters = models.player_role_clusters_job(spark, sf001)
    assert clusters.select("player_id").distinct().count() == clusters.count() > 0
    assert clusters.select("cluster").distinct().count() <= 4
