"""Data-quality operators: orphans, oversized groups, rule checks, repairs, audit records.

All checks are joins and narrow projections.  Membership tests are semi and
anti joins on the key (never a key list collected to the driver), and every
rule of a rule set is evaluated in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reason texts written to the error tables and the cleaning log.
PLAYER_FK_REASON = "ForeignKeyViolation: player_id not present in players table"
MATCH_FK_REASON = "ForeignKeyViolation: match_id not present in matches table"
SQUAD_REASON = "Team has more than 11 players"
RED_ABOVE_ONE = "Red Cards greater than 1, should be 1"
YELLOW_ABOVE_TWO = "Yellow Cards greater than 2, should be maximum 2"
TWO_YELLOWS_NO_RED = "If there are any yellow cards = 2, then player should have a red card"

SQUAD_LIMIT = 11


@dataclass(frozen=True)
class Rule:
    reason: str
    violated: Column   # true when the row breaks the rule; null counts as not broken


def card_rules() -> list[Rule]:
    """The three card rules, checked on unrepaired counts."""
    red, yellow = F.col("red_cards"), F.col("yellow_cards")
    return [
        Rule(RED_ABOVE_ONE, red > 1),
        Rule(YELLOW_ABOVE_TWO, yellow > 2),
        # A null red card count counts as "not 1".
        Rule(TWO_YELLOWS_NO_RED, (yellow == 2) & ~red.eqNullSafe(F.lit(1))),
    ]


def split_orphans(child: DataFrame, parent_keys: DataFrame, fk: str, pk: str,
                  reason: str) -> tuple[DataFrame, DataFrame]:
    """Split ``child`` into rows whose ``fk`` is a parent key and orphans.

    A null foreign key is an orphan.  Orphans carry ``reason``.  The two parts
    together are exactly ``child``.
    """
    # Repeated parent keys do no harm here, and without an aggregate on that side a hot key can be split.
    keys = parent_keys.select(F.col(pk).alias(fk))
    valid = child.join(keys, on=fk, how="left_semi")
    orphans = child.join(keys, on=fk, how="left_anti").withColumn("reason", F.lit(reason))
    return valid.select(*child.columns), orphans.select(*child.columns, "reason")


def group_sizes(df: DataFrame, key: str, name: str = "player_count") -> DataFrame:
    """Rows per non-null ``key`` value (map-side combined)."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def oversized_groups(parent: DataFrame, child: DataFrame, key: str, limit: int = SQUAD_LIMIT,
                     reason: str = SQUAD_REASON) -> DataFrame:
    """Parent rows whose key has more than ``limit`` child rows; nothing is removed."""
    big = group_sizes(child, key, "_n").filter(F.col("_n") > limit).select(key)
    return parent.join(big, on=key, how="left_semi").withColumn("reason", F.lit(reason))


def rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per (row, broken rule) with the rule's reason, in a single scan."""
    reasons = F.array(*[F.when(r.violated, F.lit(r.reason)) for r in rules])
    broken = F.filter(reasons, lambda x: x.isNotNull())
    return df.select(*df.columns, F.explode(broken).alias("reason"))


def repair_cards(stats: DataFrame) -> DataFrame:
    """Repair card counts in order: red above 1 becomes 1; yellow above 2
    becomes 2; then yellow equal to 2 sets red to 1 (also when red is null).

    A null count is never raised to a cap.  Repairing twice equals repairing once.
    """
    red = F.when(F.col("red_cards") > 1, F.lit(1)).otherwise(F.col("red_cards"))
    yellow = F.when(F.col("yellow_cards") > 2, F.lit(2)).otherwise(F.col("yellow_cards"))
    red = F.when(yellow == 2, F.lit(1)).otherwise(red)
    out = {c: F.col(c) for c in stats.columns}
    out["yellow_cards"] = yellow.cast("int")
    out["red_cards"] = red.cast("int")
    return stats.select(*[v.alias(k) for k, v in out.items()])


def log_records(findings: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Cleaning-log rows ``(row_id, table_name, reason)`` for error tables.

    ``findings`` holds (error table, its key column, its log label); each
    error row must carry a ``reason`` column.
    """
    parts = [df.select(F.col(key).cast("long").alias("row_id"),
                       F.lit(label).alias("table_name"), F.col("reason").cast("string"))
             for df, key, label in findings]
    return reduce(DataFrame.unionByName, parts)


def record_counts(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """``(table_name, old_count, new_count)`` from (label, incoming, result) pairs.

    Each count is a one-row aggregate; the report is their union, folded to
    one row per label by a tiny final aggregate.
    """
    parts = []
    for label, old, new in pairs:
        parts.append(old.agg(F.count(F.lit(1)).alias("old_count"))
                     .select(F.lit(label).alias("table_name"), "old_count",
                             F.lit(None).cast("long").alias("new_count")))
        parts.append(new.agg(F.count(F.lit(1)).alias("new_count"))
                     .select(F.lit(label).alias("table_name"),
                             F.lit(None).cast("long").alias("old_count"), "new_count"))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name")
            .agg(F.max("old_count").alias("old_count"), F.max("new_count").alias("new_count")))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row, null and distinct counts for every column of ``df``.

    Every column is grouped by its own values alone.  Distinct counts of all columns in one aggregate
    would copy each row once for every column and keep the values of all columns in memory together.
    """
    def profile(column: str) -> DataFrame:
        values = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        total = F.coalesce(F.sum("n"), F.lit(0))
        return values.agg(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), total.alias("row_count"),
                          F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                          F.count("value").alias("distinct_count"))

    return reduce(DataFrame.unionByName, [profile(column) for column in df.columns])
