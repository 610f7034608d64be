"""Vector searches against brute force, and archive records with known answers.  All data are made up."""

import datetime as dt

import numpy as np

from touchline.llm import norm_buckets, revisits, vectors, vp_tree


def brute(ids, rows, query, wanted):
    scores = (rows * rows[query]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:wanted]
    return [int(ids[i]) for i in order], [float(scores[i]) for i in order]


def test_trees_and_norm_buckets(spark):
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(700, 8)) * draw.uniform(0.2, 3, (700, 1))
    rows[100:140] = rows[20]
    ids = draw.permutation(700)
    odd = [(1000, None), (1001, []), (1002, [None] * 8), (1003, [float("nan")] * 8), (1004, [0.0] * 8)]
    table = spark.createDataFrame([(int(i), row.tolist()) for i, row in zip(ids, rows, strict=True)] + odd, "vec_id long, embedding array<double>")
    found = {}
    for row in vp_tree.nearest_vectors(table, table.where("vec_id % 20 = 0"), 20, factor=1).orderBy("rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    assert found == {int(ids[q]): brute(ids, rows, q, 20)[0] for q in np.flatnonzero(ids % 20 == 0)}

    whole = np.floor(rows * 4)
    steps = spark.createDataFrame([(int(i), [int(x) for x in row]) for i, row in zip(ids, whole, strict=True)], "vec_id long, vector array<long>")
    found = {}
    for row in norm_buckets.largest_products(steps, steps.where("vec_id % 50 = 0")).orderBy("rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    for q in np.flatnonzero(ids % 50 == 0):
        assert found[int(ids[q])] == list(zip(*brute(ids, whole, q, 5), strict=True))
    nothing = steps.where("false")
    assert norm_buckets.largest_products(nothing, nothing).count() == 0


def test_recall_of_trees_at_the_default_factor(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 16))
    rows = centres[draw.integers(0, 30, 3000)] + draw.normal(size=(3000, 16)) * 0.4
    ids = np.arange(3000)
    table = spark.createDataFrame([(int(i), row.tolist()) for i, row in zip(ids, rows, strict=True)], "vec_id long, embedding array<double>")
    found = {}
    for row in vp_tree.nearest_vectors(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    hits = sum(len(found[q] & set(brute(ids, rows, q, 20)[0])) for q in range(0, 3000, 20))
    assert hits >= 0.9 * 20 * 150


def test_revisits_match_a_plain_scan(spark):
    draw = np.random.default_rng(6)
    start = dt.datetime(2024, 1, 1)
    made = []
    for i in range(600):
        headers = {name: f"{name}{draw.integers(2)}" for name in ("etag", "last-modified") if draw.random() < 0.6}
        # Few different times, so that many records of a page share one.
        made.append((i, f"http://example.com/{draw.integers(4)}", start + dt.timedelta(minutes=int(draw.integers(60)) * 7),
                     int(draw.choice([200, 304, 304, 404])), headers, f"body {i}"))
    table = spark.createDataFrame(made, "record_id long, url string, ts timestamp, status int, headers map<string,string>, payload string")
    want = {}
    for i, url, ts, status, headers, _ in made:
        if status == 304:
            earlier = [(r[2], r[0]) for r in made if r[3] == 200 and r[1] == url and (r[2], r[0]) < (ts, i)]
            known = made[max(earlier)[1]] if earlier else None
            compared = [headers[name] == known[4][name] for name in ("etag", "last-modified") if known and name in headers and name in known[4]]
            outcome = "unknown" if not known else "resolved" if not headers or compared[:1] == [True] else "changed" if compared else "unverified"
            want[i] = (outcome, known[0], known[5]) if outcome == "resolved" else (outcome, None, None)
    found = {row["record_id"]: (row["outcome"], row["refers_to"], row["payload"]) for row in revisits.resolve_revisits(table).collect()}
    assert found == want
    assert {outcome for outcome, _, _ in want.values()} == {"resolved", "changed", "unverified", "unknown"}


def test_revisits_of_no_records(spark):
    nothing = spark.createDataFrame([], "record_id long, url string, ts timestamp, status int, headers map<string,string>, payload string")
    assert revisits.resolve_revisits(nothing).count() == 0


def test_revisits(spark):
    def at(hour):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)

    records = spark.createDataFrame([
        (1, "http://www.Example.com:80/a?y=2&x=1", at(0), 200, {"ETag": "v1", "Content-Type": "text/html", "Date": "old"}, "first"),
        (2, "https://example.com/a?x=1&y=2#top", at(0.2), 304, {"etag": "W/v1", "date": "new", "Content-Type": "none"}, None),
        (3, "http://example.com/a?x=1&y=2", at(9), 304, {"ETag": "v1"}, None),
        (4, "http://example.com/a?x=1&y=2", at(10), 200, {"ETag": "v2"}, "second"),
        (5, "http://example.com/a?x=1&y=2", at(30), 304, {"ETag": "v1"}, None),
        (6, "http://example.com/b", at(30), 304, None, None),
        (7, None, None, 304, {}, None),
        (8, "http://example.com/c", at(1), 200, {"Last-Modified": "monday"}, "third"),
        (9, "http://example.com/c", at(2), 304, {"ETag": "v1"}, None),
        (10, "http://example.com/c", at(3), 304, {}, None),
    ], "record_id long, url string, ts timestamp, status int, headers map<string,string>, payload string")
    found = {row["record_id"]: row for row in revisits.resolve_revisits(records).collect()}
    assert {k: (row["outcome"], row["refers_to"], row["payload"]) for k, row in found.items()} == {
        2: ("resolved", 1, "first"), 3: ("resolved", 1, "first"), 5: ("changed", None, None),
        6: ("unknown", None, None), 7: ("unknown", None, None),
        9: ("unverified", None, None), 10: ("resolved", 8, "third")}
    assert found[2]["headers"] == {"etag": "W/v1", "content-type": "text/html", "date": "new"}


def test_vectors_of_several_lengths_in_many_small_blocks(spark, monkeypatch):
    for name, size in (("SHARD", 90), ("QUERY_BLOCK", 7), ("QUERIES_AT_ONCE", 5)):
        monkeypatch.setattr(vectors, name, size)
    draw = np.random.default_rng(8)
    made = {i: draw.integers(-9, 9, 3 + i % 2) for i in range(300)}
    table = spark.createDataFrame([(i, [int(x) for x in row]) for i, row in made.items()], "vec_id long, vector array<long>")
    found = {}
    for row in norm_buckets.largest_products(table, table.where("vec_id % 10 < 2")).orderBy("rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert len(found) == 60
    for query, hits in found.items():
        scores = sorted((-int(row @ made[query]), i) for i, row in made.items() if i != query and i % 2 == query % 2)
        assert hits == [(i, -score) for score, i in scores[:5]]
