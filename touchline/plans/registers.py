"""Recognise players in registers that use other ids and spellings."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.session import ensure_checkpoint_dir
from touchline.sources.tables import read_table

LEAST = 0.6
# Two numbers each, so at most a few MB are sent to every executor.
BROADCAST_PIECES = 500_000


def pieces_of(name: str | None) -> list[str]:
    """All runs of three characters within the words of a name, each word with a space on both sides.

    Case, combining accents, extra spaces and the order of words make no difference.
    """
    letters = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.category(c).startswith("M"))
    return sorted({f" {word} "[i:i + 3] for word in letters.lower().split() for i in range(len(word))})


@lru_cache(100_000)
def piece_number(piece: str) -> int:
    """A piece as a whole number with 21 bits for each character, so equal numbers are equal pieces."""
    return sum(ord(c) << 21 * i for i, c in enumerate(piece))


@F.pandas_udf(T.ArrayType(T.LongType()))
def name_pieces(names: pd.Series) -> pd.Series:
    return names.map(lambda name: [piece_number(piece) for piece in pieces_of(name)])


def _people(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Id, birthdate and pieces of everyone who has both a birthdate and a name with a word in it."""
    return (rows.where(F.col("birthdate").isNotNull() & F.col(name).isNotNull())
            .select(F.col(key).alias("id"), "birthdate", name_pieces(name).alias("pieces")).where(F.size("pieces") > 0))


def _date_keys(birthdate: str) -> Column:
    """Year and month, year and day, month and day: two dates that agree in two parts share one of them.

    Equal dates share all three; only the first is a multiple of 100.
    """
    year, month, day = F.year(birthdate), F.month(birthdate), F.day(birthdate)
    return F.array(year * 10_000 + month * 100, year * 10_000 + day, -(month * 100 + day))


def _entries(people: DataFrame, numbers: DataFrame, least: float) -> DataFrame:
    """Everyone under each of their rarest pieces and each pair of date parts.

    Names that share enough pieces share one of the first few in any fixed order.  In order of
    rarity these are the pieces that fewest others have.
    """
    ranked = (people.select("id", "birthdate", F.size("pieces").alias("size"), F.explode("pieces").alias("piece")).join(numbers, "piece")
              .groupBy("id", "birthdate", "size").agg(F.array_sort(F.collect_list(F.struct("times", "piece"))).alias("ranked")))
    # A tiny allowance keeps rounding from shortening the prefix.
    first = F.col("size") - F.ceil(F.col("size") * least - 1e-9).cast("int") + 1
    entered = ranked.select("id", "birthdate", F.transform("ranked", lambda p: p.piece).alias("pieces"), first.alias("first"))
    return (entered.select("id", "birthdate", "pieces", F.posexplode(F.slice("pieces", F.lit(1), F.col("first"))).alias("place", "piece"))
            .select("*", F.explode(_date_keys("birthdate")).alias("date_key")))


def matching_people(left: DataFrame, right: DataFrame, least: float = LEAST) -> DataFrame:
    """Pairs (``left_id``, ``right_id``, ``similarity``) of people with similar names and birthdates.

    Both tables have id, birthdate and pieces.  ``similarity`` is the share of all pieces of both
    names that they have in common, ``least`` or more; two of year, month and day must agree.
    """
    ensure_checkpoint_dir(left.sparkSession)
    left, right = left.checkpoint(), right.checkpoint()
    numbers = left.union(right).select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("times")).checkpoint()
    numbers = F.broadcast(numbers) if numbers.count() <= BROADCAST_PIECES else numbers.hint("merge")
    sides = [_entries(people, numbers, least).select(F.struct("id", "birthdate", "pieces", "place").alias(name), "piece", "date_key")
             for people, name in ((left, "l"), (right, "r"))]
    # People have many entries each, far more than the size of their table lets expect, so no side is ever sent to all executors.
    met = sides[0].hint("merge").join(sides[1], ["piece", "date_key"])
    sizes = F.size("l.pieces"), F.size("r.pieces")
    # If this is the first piece that both have, they can have no more in common than what follows it.
    most = F.least(*(size - F.col(f"{name}.place") for size, name in zip(sizes, "lr", strict=True)))
    possible = met.where((most >= (sizes[0] + sizes[1]) * (least / (1 + least)) - 1e-6)
                         & ((F.col("l.birthdate") != F.col("r.birthdate")) | (F.col("date_key") % 100 == 0)))
    # A pair meets under every key that both have; it counts under the first one only.
    both = possible.select("l", "r", "piece", F.array_intersect("l.pieces", "r.pieces").alias("both")).where(F.get("both", F.lit(0)) == F.col("piece"))
    common = F.size("both")
    similarity = common / (sizes[0] + sizes[1] - common)
    return both.select(F.col("l.id").alias("left_id"), F.col("r.id").alias("right_id"), similarity.alias("similarity")).where(F.col("similarity") >= least)


def rekeyed_players(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the register that describe a stored player."""
    entries = _people(read_table(spark, root, "registrations"), "registration_id", "full_name")
    players = _people(read_table(spark, root, "players"), "player_id", "player_name")
    return matching_people(entries, players).withColumnsRenamed({"left_id": "registration_id", "right_id": "player_id"})
