from collections import defaultdict, deque

import numpy as np
from pyspark.sql import functions as F

from touchline.operators import graph
from touchline.plans import network


def _edges(spark, root):
    t = spark.read.parquet(f"{root}/transfer_history.parquet").collect()
    return [(r.from_team_id, r.to_team_id) for r in t if r.from_team_id is not None and r.to_team_id is not None], t


def test_components_match_union_find(spark, odd):
    edges, t = _edges(spark, odd)
    teams = [r.team_id for r in spark.read.parquet(f"{odd}/teams.parquet").collect()]
    ids = set(teams) | {x for r in t for x in (r.from_team_id, r.to_team_id) if x is not None}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.team_id: (r.component_id, r.component_size)
           for r in network.transfer_network_components_job(spark, odd).collect()}
    assert got == want


def test_hops_match_bfs(spark, odd):
    edges, _ = _edges(spark, odd)
    source = min(r.team_id for r in spark.read.parquet(f"{odd}/teams.parquet").collect())
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    dist, queue = {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r.team_id: r.hops for r in network.transfer_path_hops_job(spark, odd).collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark, sf001):
    edges, _ = _edges(spark, sf001)
    ids = sorted({x for e in edges for x in e})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b in edges:
        w[ix[a], ix[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    got = {row.team_id: row.rank for row in network.transfer_pagerank_job(spark, sf001).collect()}
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in ids:
        assert abs(got[v] - r[ix[v]]) < 1e-9


def test_long_chain_and_empty_network(spark):
    chain = spark.range(300).select((F.col("id") + 1).alias("src"), F.col("id").alias("dst"))
    labels = graph.connected_components(spark, spark.range(302), chain).collect()
    assert {r.id: r.label for r in labels} == {i: 0 if i <= 300 else i for i in range(302)}
    none = spark.createDataFrame([], "src long, dst long, w double")
    assert graph.pagerank(spark, none).count() == 0


def test_pagerank_converges_for_high_damping(spark):
    ring = spark.createDataFrame([(i, (i + 1) % 4, 1.0) for i in range(4)] + [(0, 2, 1.0)], "src long, dst long, w double")
    ranks = {r.id: r.r for r in graph.pagerank(spark, ring, damping=0.9).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9
    assert abs(ranks[1] - (0.1 / 4 + 0.9 * ranks[0] / 2)) < 1e-9
