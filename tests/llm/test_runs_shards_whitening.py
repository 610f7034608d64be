"""Periodic runs, shards and whitening against brute force.  All data are made up."""

import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import periodic_runs, sharding, whitening


def brute_runs(words, times=4, shortest=6):
    """Every stretch with smallest period q that cannot be extended, by trying all periods."""
    runs = {}
    for q in range(1, len(words) // times + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + q
                if length >= max(shortest, times * q):
                    runs.setdefault((start, length), q)
                start = None
    return sorted((start, length, q) for (start, length), q in runs.items())


def test_runs_match_brute_force():
    draw = random.Random(2)
    for _ in range(1500):
        words = draw.choices(range(draw.choice([1, 2, 3, 30])), k=draw.randint(1, 60))
        for _ in range(draw.randint(0, 3)):
            block = draw.choices(range(3), k=draw.randint(1, 6))
            at = draw.randint(0, len(words))
            words[at:at] = (block * 9)[:draw.randint(4, 9 * len(block))]
        numbers = np.unique(words, return_inverse=True)[1].astype(np.int32)
        want = [(s, n, q) for s, n, q in brute_runs(words)]
        assert sorted(periodic_runs.find_runs(numbers)) == want


def test_collapsed_texts(spark):
    texts = [None, "", " \t\n", "a", "x " * 200_000, "go go go go go", "go go go go go go stop", "a b\tc a b c a b c a b c d",
             "é ü é ü é ü é ü", "one two three"]
    table = spark.createDataFrame([(i, text, "other", 1) for i, text in enumerate(texts)] + [(3, "a", None, 2), (None, "b " * 6, None, 3)],
                                  "doc_id long, text string, runs string, n int")
    rows = {row["doc_id"]: row for row in periodic_runs.collapse_runs(table).collect()}
    assert len(rows) == len(texts) + 1
    assert [rows[i]["collapsed"] for i in range(len(texts))] == [
        "", "", "", "a", "x", "go go go go go", "go stop", "a b c d", "é ü", "one two three"]
    assert [tuple(run) for run in rows[7]["runs"]] == [(0, 12, 3)] and [tuple(run) for run in rows[4]["runs"]] == [(0, 200_000, 1)]
    assert rows[None]["collapsed"] == "b"
    report = {row["doc_id"]: row for row in periodic_runs.run_report(table).collect()}
    assert tuple(report[7])[1:6] == (1, 0, 12, 3, 4000) and tuple(report[0])[1:6] == (0, None, None, None, None)
    assert periodic_runs.run_report(table.where("false")).count() == 0


def test_shards(spark):
    texts = [None, "", "é", "long " * 20_000, *["same"] * 3000]
    table = spark.createDataFrame([(i, text, "x", -1) for i, text in enumerate(texts)] + [(None, "a", "x", 0)] * 40 + [(7, "b", "x", 0)] * 2,
                                  "doc_id long, text string, shard string, slot int").repartition(5)
    rows = sharding.shard_plan(table, 8).collect()
    assert len(rows) == table.count()
    slots, shard_of = {}, {}
    for row in rows:
        text = (texts[row["doc_id"]] or "").encode() if row["doc_id"] not in (None, 7) else None
        assert text is None or (row["size"], row["text_crc32"]) == (len(text) + 1, crc32(text))
        assert row["grown_shard"] in (row["shard"], 8)
        assert shard_of.setdefault(row["doc_id"], row["shard"]) == row["shard"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert sorted(slots) == list(range(8)) and all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert 250 < sum(row["grown_shard"] == 8 for row in rows) < 430
    assert sharding.shard_plan(table.where("false"), 8).count() == 0


def test_keys_move_only_into_new_shards():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 20_000).astype(np.uint64)
    before = sharding.jump(keys, 1)
    assert not before.any()
    for shards in range(2, 40):
        after = sharding.jump(keys, shards)
        moved = after != before
        assert (after[moved] == shards - 1).all() and abs(moved.mean() - 1 / shards) < 0.02
        before = after


def test_written_shards_hold_all_documents(spark, tmp_path):
    table = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    sharding.write_shards(table, str(tmp_path / "shards"), 3)
    found = spark.read.parquet(str(tmp_path / "shards"))
    assert found.drop("shard").exceptAll(table).isEmpty() and found.count() == 500
    assert found.select("shard").distinct().count() == 3


def test_components_match_known_eigenvectors():
    draw = np.random.default_rng(1)
    for values in ([5, 4, 3, 2, 1, 0], [7, 7, 7, 1, 1], [3, 3, 3], [1e9, 1, 1e-3, 1e-9], [2, 1, 0, -1, -2], list(range(60))):
        basis = np.linalg.qr(draw.standard_normal((len(values), len(values))))[0]
        matrix = basis * np.array(values, float) @ basis.T
        found = whitening.leading_components(matrix, 4)
        wanted = sorted(values, reverse=True)[:4]
        assert np.allclose(found.T @ found, np.eye(len(wanted)), atol=1e-12)
        assert np.abs(matrix @ found - found * wanted).max() <= 1e-12 * max(map(abs, values))


def test_whitened_vectors(spark):
    draw = np.random.default_rng(6)
    rows = np.floor(draw.standard_normal((900, 7)) * [90, 50, 30, 20, 9, 5, 2] + 1000).astype(int).tolist()
    table = spark.createDataFrame([(i, row, 0) for i, row in enumerate(rows + rows[:300])]
                                  + [(5000, None, 0), (5001, [], 0), (5002, [1, 2], 0)], "vec_id long, vector array<long>, component int")
    found = sorted(whitening.whiten(table).collect())
    fit = np.unique(rows, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * 1200 and {row["n"] for row in found} == {n}
    for row in found:
        vector, at = np.array((rows + rows[:300])[row["vec_id"]]), -row["component"]
        assert row["deviation"] == int(((n * vector - sums) ** 2).sum())
        assert abs(row["whitened"]) == pytest.approx(abs((vector - sums / n) @ vectors[:, at]) / np.sqrt(values[at]), abs=1e-9)
        assert row["explained"] == pytest.approx(values[at] / values.sum()) and row["identity_error"] < 1e-9
    assert whitening.whiten(table.where("false")).count() == 0
    assert whitening.whiten(table.where("vec_id in (1, 5000)")).count() == 0
