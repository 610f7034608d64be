import math

from pyspark.sql import functions as F

from touchline.plans import players
from tests.helpers import duck_rows


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.season: r.approx_players for r in players.approx_distinct_players_by_season_job(spark, sf001).collect()}
    _, exact = duck_rows(sf001, """
        SELECT year(m.match_date), COUNT(DISTINCT s.player_id) FROM player_stats s
        JOIN match_results m ON s.match_id = m.match_id WHERE s.player_id IS NOT NULL GROUP BY 1""")
    assert set(got) == {r[0] for r in exact}
    for season, n in exact:
        assert abs(got[season] - n) <= 0.05 * n


def test_quantiles_rank_error(spark, sf001):
    got = {r.position: r for r in players.approx_market_value_quantiles_job(spark, sf001).collect()}
    values = {}
    for r in spark.read.parquet(f"{sf001}/players.parquet").filter(F.col("market_value").isNotNull()).collect():
        values.setdefault(r.position, []).append(r.market_value)
    for pos, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[pos].n == n
        for q, v in ((0.5, got[pos].p50), (0.9, got[pos].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9 or \
                ranks[0] <= target <= ranks[-1]


def test_frequent_scorers_bounds(spark, odd):
    got = {r.player_id: r.est_goals for r in players.frequent_scorers_approx_job(spark, odd).collect()}
    _, exact = duck_rows(odd, "SELECT player_id, COALESCE(SUM(goals), 0) FROM player_stats "
                              "WHERE player_id IS NOT NULL GROUP BY 1")
    total = sum(g for _, g in exact)
    for pid, g in exact:
        if g >= 0.01 * total:
            assert pid in got and abs(got[pid] - g) <= 0.001 * total
        if g < 0.009 * total:
            assert pid not in got


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = players.stat_sample_by_season_job(spark, sf001)
    b = players.stat_sample_by_season_job(spark, sf001)
    assert sorted(r.stat_id for r in a.collect()) == sorted(r.stat_id for r in b.collect())
    kept = {r.season: r["count"] for r in a.groupBy("season").count().collect()}
    _, sizes = duck_rows(sf001, "SELECT year(m.match_date), COUNT(*) FROM player_stats s "
                                "JOIN match_results m ON s.match_id = m.match_id GROUP BY 1")
    for season, n in sizes:
        k = kept.get(season, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
