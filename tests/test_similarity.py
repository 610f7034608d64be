import numpy as np
import pytest

from touchline.plans import similarity


@pytest.mark.parametrize("box_size", [512, 12])
def test_top5_matches_brute_force(spark, sf001, box_size, monkeypatch):
    monkeypatch.setattr(similarity, "VISITORS_PER_TASK", 40 * box_size)
    got = {}
    stats = spark.read.parquet(f"{sf001}/player_stats.parquet")
    for r in similarity.player_similarity_top5(stats, box_size=box_size).collect():
        got.setdefault(r.player_id, []).append((r.rank, r.other_id, r.similarity))
    sums = {}
    for r in spark.read.parquet(f"{sf001}/player_stats.parquet").collect():
        if r.player_id is None:
            continue
        s = sums.setdefault(r.player_id, [0, 0, 0, 0, 0])
        for i, v in enumerate((r.goals, r.assists, r.yellow_cards, r.red_cards, r.mins_played)):
            s[i] += v or 0
    ids = sorted(p for p, s in sums.items() if s[4] >= 900 and any(s[:4]))
    vec = np.array([[90.0 / sums[p][4] * x for x in sums[p][:4]] for p in ids])
    unit = vec / np.linalg.norm(vec, axis=1, keepdims=True)
    sim = unit @ unit.T
    assert set(got) == set(ids)
    for i, p in enumerate(ids):
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-round(sim[i, j], 12), ids[j]))[:5]
        want = [(n + 1, ids[j], sim[i, j]) for n, j in enumerate(order)]
        have = sorted(got[p])
        assert len(have) == len(want)
        for (rk, oid, s), (wrk, woid, ws) in zip(have, want):
            assert rk == wrk and abs(s - ws) < 1e-9
            if oid != woid:
                # Only an exact tie in similarity may reorder ids.
                assert abs(sim[i, ids.index(oid)] - ws) < 1e-9


def test_few_players(spark):
    schema = "player_id long, goals int, assists int, yellow_cards int, red_cards int, mins_played int"
    lines = [(1, 1, 0, 0, 0, 900), (2, 2, 0, None, 0, 1000), (3, 0, 1, 0, 0, 950), (4, 0, 0, 0, 0, 950), (5, 9, 0, 0, 0, 10), (None, 1, 1, 1, 1, 999)]
    found = similarity.player_similarity_top5(spark.createDataFrame(lines, schema)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 1.0), (1, 2, 3, 0.0), (2, 1, 1, 1.0), (2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    assert similarity.player_similarity_top5(spark.createDataFrame(lines[:1], schema)).count() == 0
    assert similarity.player_similarity_top5(spark.createDataFrame([], schema)).count() == 0
