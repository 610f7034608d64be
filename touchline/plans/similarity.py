"""Most similar players by per-ninety-minute output, found exactly without comparing all pairs.

Cosine similarity ignores vector length, so players whose counts (goals, assists, yellow and red
cards) point the same way form one class and are similar with cosine exactly 1.  The search runs
over classes, and a class gives only its smallest player ids:

1. the classes are split at medians into boxes of a few hundred;
2. each class is compared with its own box, which bounds how far its ``k``-th best can be;
3. it then visits the other boxes that reach into that distance, and no more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.session import ensure_checkpoint_dir
from touchline.sources.tables import read_table

COUNTS = ("goals", "assists", "yellow_cards", "red_cards")
# The splits are learned from at most about this many classes; all classes are then put into boxes.
SPLITS_LEARNED_FROM = 200_000
MOST_BOXES = 4_096
VISITORS_PER_TASK = 20_000
COMPARED_AT_ONCE = 1_024
ROUNDING = 1e-9


def regular_players(stats: DataFrame, min_minutes: int) -> DataFrame:
    """player_id, direction (equal for players of one class) and the vector at length 1."""
    per = stats.filter(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS + ("mins_played",)])
    total = sum((F.col(c) for c in COUNTS), F.lit(0)).cast("decimal(20,0)")
    norm = F.sqrt(sum((F.col(c).cast("double") ** 2 for c in COUNTS), F.lit(0.0)))
    # Each count divided by the sum of all, as a decimal, is equal for players of one class.
    return per.filter((F.col("mins_played") >= min_minutes) & (F.greatest(*COUNTS) > 0)).select(
        "player_id", F.struct(*[(F.col(c).cast("decimal(20,0)") / total).alias(c) for c in COUNTS]).alias("direction"),
        F.array(*[F.col(c) / norm for c in COUNTS]).alias("vector"))


def best_split(points: np.ndarray) -> tuple[int, float] | None:
    """Coordinate and limit that halve the points, along the widest coordinate that does so fairly."""
    choices = []
    for at, values in enumerate(points.T):
        limit, top = np.sort(values)[(len(values) - 1) // 2], values.max()
        if limit == top:
            below = values[values < top]
            if not len(below):
                continue
            limit = below.max()
        share = (values <= limit).mean()
        choices.append((min(share, 1 - share, 0.3), top - values.min(), at, float(limit)))
    return max(choices)[2:] if choices else None


def median_splits(points: np.ndarray, box_size: float) -> np.ndarray:
    """Splits as rows of coordinate, limit, next below and next above; boxes are negative numbers."""
    splits: list[tuple] = []
    todo, boxes = [(points, None, 0)], 0
    while todo:
        inside, parent, side = todo.pop()
        split = best_split(inside) if len(inside) > box_size else None
        if split:
            number = len(splits)
            splits.append([*split, 0, 0])
            low = inside[:, split[0]] <= split[1]
            todo += [(inside[low], number, 2), (inside[~low], number, 3)]
        else:
            boxes += 1
            number = -boxes
        if parent is not None:
            splits[parent][side] = number
    return np.array(splits, float).reshape(-1, 4)


def box_of(points: np.ndarray, splits: np.ndarray) -> np.ndarray:
    at = np.full(len(points), 0 if len(splits) else -1)
    while len(inside := np.flatnonzero(at >= 0)):
        split = splits[at[inside]]
        above = points[inside, split[:, 0].astype(int)] > split[:, 1]
        at[inside] = np.where(above, split[:, 3], split[:, 2])
    return at


def most_similar(asked: pd.DataFrame, others: pd.DataFrame, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per row of ``asked``, ids and similarities of its best ``k`` others, ties to the smaller id."""
    others = others.sort_values("class_id")
    ids, points = others["class_id"].to_numpy(), np.stack(others["vector"])
    for start in range(0, len(asked), COMPARED_AT_ONCE):
        block = asked.iloc[start:start + COMPARED_AT_ONCE]
        vectors = np.stack(block["vector"])
        similar = np.minimum(sum(np.multiply.outer(a, b) for a, b in zip(vectors.T, points.T, strict=True)), 1.0)
        similar[block["class_id"].to_numpy()[:, None] == ids] = -1
        best = np.argsort(-similar, axis=1, kind="stable")[:, :k]
        for row, chosen in zip(similar, best, strict=True):
            chosen = chosen[row[chosen] >= 0]
            yield ids[chosen], row[chosen]


def nearest_classes(classes: DataFrame, k: int, box_size: int) -> DataFrame:
    """class_id, other_id and similarity of the ``k`` best others of each class, ties to the smaller id.

    ``classes``: class_id and vector, all different, of length 1 and without negative numbers.
    The driver holds a bounded sample, the splits and the corners of at most about MOST_BOXES boxes.
    """
    n = classes.count()
    share = min(1.0, SPLITS_LEARNED_FROM / max(n, 1))
    learned = classes.select("vector") if share == 1 else classes.select("vector").sample(share, seed=1)
    points = np.array([row["vector"] for row in learned.collect()]).reshape(-1, len(COUNTS))
    splits = median_splits(points, max(box_size * share, 2 * len(points) / MOST_BOXES))

    def put(frames):
        for frame in frames:
            if len(frame):
                yield frame.assign(box=box_of(np.stack(frame["vector"]), splits))

    boxed = classes.select("class_id", "vector").mapInPandas(put, "class_id long, vector array<double>, box int").checkpoint()
    corner = [f(F.col("vector")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(len(COUNTS))]
    corners = np.array([list(row) for row in boxed.groupBy("box").agg(*corner).collect()], float).reshape(-1, 1 + 2 * len(COUNTS))
    numbers, low, high = corners[:, 0].astype(int), corners[:, 1:1 + len(COUNTS)], corners[:, 1 + len(COUNTS):]

    def search_own(box: pd.DataFrame) -> pd.DataFrame:
        found = list(most_similar(box, box, k))
        visits = []
        for vector, (_, similar) in zip(box["vector"], found, strict=True):
            away = (np.maximum(np.maximum(low - vector, vector - high), 0) ** 2).sum(axis=1)
            reach = 2 - 2 * similar[-1] + ROUNDING if len(similar) == k else np.inf
            visits.append(numbers[(away <= reach) & (numbers != box["box"].iloc[0])])
        return box.assign(others=[ids for ids, _ in found], similar=[similar for _, similar in found], visits=visits).drop(columns="box")

    own = boxed.groupBy("box").applyInPandas(
        search_own, "class_id long, vector array<double>, others array<long>, similar array<double>, visits array<int>").checkpoint()

    # A box with very many visitors is searched by several tasks.
    visits = own.select("class_id", "vector", F.explode("visits").alias("box"))
    tasks = visits.groupBy("box").agg(F.ceil(F.count(F.lit(1)) / VISITORS_PER_TASK).alias("tasks"))
    asked = visits.join(tasks, "box").withColumn("task", F.pmod(F.xxhash64("class_id"), "tasks")).drop("tasks")
    numbered = tasks.select("box", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"))
    held = boxed.join(numbered, "box")

    def search_visited(visitors: pd.DataFrame, box: pd.DataFrame) -> pd.DataFrame:
        found = list(most_similar(visitors, box, k)) if len(visitors) and len(box) else []
        return pd.DataFrame({"class_id": visitors["class_id"].to_numpy()[:len(found)], "others": [ids for ids, _ in found],
                             "similar": [similar for _, similar in found]})

    visited = asked.groupBy("box", "task").cogroup(held.groupBy("box", "task")).applyInPandas(
        search_visited, "class_id long, others array<long>, similar array<double>")
    found = (own.select("class_id", "others", "similar").union(visited)
             .select("class_id", F.inline(F.arrays_zip(F.col("others").alias("other_id"), F.col("similar").alias("similarity")))))
    best = Window.partitionBy("class_id").orderBy(F.desc("similarity"), "other_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def player_similarity_top5(stats: DataFrame, k: int = 5, min_minutes: int = 900, box_size: int = 512) -> DataFrame:
    """For each regular player, the ``k`` most similar others (ties to the smaller id)."""
    ensure_checkpoint_dir(stats.sparkSession)
    players = regular_players(stats, min_minutes).checkpoint()
    by_id = Window.partitionBy("direction").orderBy("player_id")
    # A class is known by its smallest player id, which also decides ties between classes.
    classes = (players.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
               .groupBy("direction").agg(F.min("player_id").alias("class_id"), F.collect_list("player_id").alias("members"),
                                         F.min("vector").alias("vector")).checkpoint())
    itself = classes.select("class_id", F.col("class_id").alias("other_id"), F.lit(1.0).alias("similarity"))
    members = classes.select(F.col("class_id").alias("other_id"), F.explode("members").alias("member"))
    choices = (nearest_classes(classes, k, box_size).union(itself).join(members, "other_id")
               .groupBy("class_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("order"), "member"))).alias("choices")))
    answers = players.join(classes.select("direction", "class_id").join(choices, "class_id"), "direction")
    others = F.slice(F.filter("choices", lambda c: c.member != F.col("player_id")), 1, k)
    return (answers.select("player_id", F.posexplode(others).alias("place", "other"))
            .select("player_id", (F.col("place") + 1).alias("rank"), F.col("other.member").alias("other_id"),
                    (-F.col("other.order")).alias("similarity")))


def player_similarity_top5_job(spark: SparkSession, root: str) -> DataFrame:
    return player_similarity_top5(read_table(spark, root, "player_stats"))
