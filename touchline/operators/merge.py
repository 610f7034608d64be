"""Snapshot merging and change capture.

``upsert`` applies an incoming snapshot to a stored table: the incoming row
replaces the stored row whole (nulls included), new keys are added and keys
that are not incoming stay.  It is one full outer join, so each side is computed and
shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import ensure_checkpoint_dir

DELETED = "Deleted"
UPDATED = "Updated"
RANGE_WIDTH = 1_000
# One number each, so at most a few MB are sent to every executor.
BROADCAST_RANGES = 500_000
# Key filters take SLOTS bits, two bytes, for each incoming key, in arrays of 512 numbers of 64 bits.
SLOTS = 16
MOST_FILTERED = 100_000_000
FEW = 4


def upsert(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Merge ``incoming`` (one row per key) into ``stored``."""
    # Plain columns: structs holding the key once more would make every shuffled and sorted row larger.
    new = incoming.select(F.col(key), F.lit(True).alias("_sent"), *[F.col(c).alias("_new_" + c) for c in stored.columns if c != key])
    both = stored.join(new, on=key, how="full")
    return both.select(*[F.col(c) if c == key else F.when(F.col("_sent"), F.col("_new_" + c)).otherwise(F.col(c)).alias(c)
                         for c in stored.columns])


def split_by_keys(stored: DataFrame, incoming: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """The stored rows whose key may be incoming, and those whose key certainly is not.

    For a snapshot that names few of the stored keys: joined with the first part alone, it leaves the
    second one unshuffled.  A bit for each hashed incoming key is sent to the stored rows, so about one
    in ``SLOTS`` of the other rows stays in the first part as well.  Where the snapshot isn't small
    against the stored table, all rows do and there is no second part.
    """
    sent = incoming.count()
    if sent > MOST_FILTERED or sent * FEW > stored.count():
        return stored, None
    arrays = sent * SLOTS // (64 * 512) + 1
    slot = F.pmod(F.xxhash64(key), F.lit(arrays * 512 * 64))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    # Every number is there at least once, so that its place in the sorted array is known.
    numbers = (incoming.select(F.shiftright(slot, 6).alias("at"), bit.alias("bits"))
               .union(incoming.sparkSession.range(arrays * 512).select("id", F.lit(0).cast("long")))
               .groupBy("at").agg(F.bit_or("bits").alias("bits")))
    arrays_of = F.transform(F.array_sort(F.collect_list(F.struct("at", "bits"))), lambda number: number["bits"])
    named = F.broadcast(numbers.groupBy(F.shiftright("at", 9).alias("_array")).agg(arrays_of.alias("_bits")))
    found = ((F.shiftright(slot, 15) == F.col("_array"))
             & (F.getbit(F.get("_bits", (F.shiftright(slot, 6) % 512).cast("int")), (slot % 64).cast("int")) == 1))
    return stored.join(named, found, "left_semi"), stored.join(named, found, "left_anti")


def upsert_few(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """``upsert`` that shuffles few stored rows if few of their keys are incoming; it counts both tables first."""
    near, far = split_by_keys(stored, incoming, key)
    merged = upsert(near, incoming, key)
    return merged if far is None else merged.union(far)


def differs(a: Column, b: Column) -> Column:
    """Value inequality where null equals null and null differs from a value."""
    return ~a.eqNullSafe(b)


def _aligned(stored: DataFrame, incoming: DataFrame, key: str, prefix: str = "_in_") -> DataFrame:
    renamed = incoming.select(F.col(key), F.lit(True).alias(prefix + "present"),
                              *[F.col(c).alias(prefix + c) for c in incoming.columns if c != key])
    return stored.join(renamed, on=key, how="left")


def change_history(stored: DataFrame, incoming: DataFrame, key: str, change_time: Column,
                   compare: list[str] | None = None) -> DataFrame:
    """Old image of every stored row that the snapshot deletes or updates.

    ``Deleted`` when the key is not incoming, ``Updated`` when any compared
    column differs by value.  Inserts emit nothing.  One left join on the key.
    """
    compare = compare or [c for c in stored.columns if c != key]
    joined = _aligned(stored, incoming, key)
    changed = reduce(lambda acc, c: acc | c,
                     [differs(F.col(c), F.col("_in_" + c)) for c in compare], F.lit(False))
    operation = (F.when(F.col("_in_present").isNull(), F.lit(DELETED))
                 .when(changed, F.lit(UPDATED)))
    return (joined.withColumn("operation", operation)
            .filter(F.col("operation").isNotNull())
            .select(*stored.columns, "operation", change_time.alias("change_time")))


def _digests(rows: DataFrame, key: str, width: int) -> DataFrame:
    """One row per key range that holds rows: how many, and two digests of all their values."""
    # A hash skips nulls, so it also takes in which values are missing.
    values = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    return rows.groupBy(_range(key, width)).agg(
        F.count(F.lit(1)).alias("n"), *[F.bit_xor(F.xxhash64(F.lit(seed), *values)).alias(f"digest_{seed}") for seed in (1, 2)])


def _range(key: str, width: int) -> Column:
    return (F.col(key) - F.pmod(F.col(key), F.lit(width))).alias("first_key")


def in_changed_ranges(stored: DataFrame, incoming: DataFrame, key: str, width: int = RANGE_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Both tables without the key ranges in which they are equal.

    For large tables of which a snapshot repeats most rows unchanged.  Digests of ``width`` whole-number
    keys at a time are compared first, and only the rows of differing ranges remain to be joined.
    Each table is read twice, but equal rows are never shuffled.  Needs one row per key on each side;
    rows without a key are left out.
    """
    ensure_checkpoint_dir(stored.sparkSession)
    incoming = incoming.select(*stored.columns)
    digests = _digests(stored, key, width).union(_digests(incoming, key, width))
    # Equal ranges give two equal rows.
    changed = (digests.groupBy(*digests.columns).count().where("count = 1 AND first_key IS NOT NULL")
               .select("first_key").distinct().checkpoint())
    found = F.broadcast(changed) if changed.count() <= BROADCAST_RANGES else changed
    left, right = (rows.withColumn("first_key", _range(key, width)).join(found, "first_key", "left_semi").drop("first_key")
                   for rows in (stored, incoming))
    return left, right


def changed_columns(stored: DataFrame, incoming: DataFrame, key: str,
                    compare: list[str] | None = None) -> DataFrame:
    """For each key present on both sides with differences, the changed column names."""
    compare = compare or [c for c in stored.columns if c != key]
    joined = stored.join(
        incoming.select(key, *[F.col(c).alias("_in_" + c) for c in compare]), on=key, how="inner")
    names = F.array(*[F.when(differs(F.col(c), F.col("_in_" + c)), F.lit(c)) for c in compare])
    listed = F.filter(names, lambda n: n.isNotNull())
    return (joined.select(key, listed.alias("changed_columns"))
            .filter(F.size("changed_columns") > 0)
            .withColumn("n_changed", F.size("changed_columns").cast("int")))


def classify_changes(stored: DataFrame, incoming: DataFrame, key: str,
                     report_absent: bool) -> DataFrame:
    """Per key: ``inserted``, ``updated`` or (optionally) ``absent``; unchanged keys drop out."""
    compare = [c for c in stored.columns if c != key]
    s = stored.select(key, F.lit(True).alias("_s"), *[F.col(c).alias("_s_" + c) for c in compare])
    i = incoming.select(key, F.lit(True).alias("_i"), *[F.col(c).alias("_i_" + c) for c in compare])
    how = "full" if report_absent else "left"
    joined = i.join(s, on=key, how=how) if not report_absent else s.join(i, on=key, how="full")
    changed = reduce(lambda acc, c: acc | c,
                     [differs(F.col("_s_" + c), F.col("_i_" + c)) for c in compare], F.lit(False))
    change = (F.when(F.col("_s").isNull(), F.lit("inserted"))
              .when(F.col("_i").isNull(), F.lit("absent"))
              .when(changed, F.lit("updated")))
    return (joined.select(F.col(key).alias("key_id"), change.alias("change"))
            .filter(F.col("change").isNotNull()))
