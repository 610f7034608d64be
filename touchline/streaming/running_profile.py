"""The player profile kept current from changes instead of rebuilt from all appearances.

Appearances and transfers are by far the larger tables, and a snapshot touches few of their rows.  So
the job keeps what each player's rows add up to.  A changed row takes back what it contributed before
and adds what it contributes now.  First dates cannot be taken back from a minimum, so moves are
counted by date, and the first date is the smallest that still has one.
"""

from __future__ import annotations

import json
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import DEFAULT_AS_OF
from touchline.plans.profile import FRANCE, ITALY, moves_by_player, profile_from_aggregates
from touchline.schemas import PLAYERS, STATS, TEAMS, TRANSFERS
from touchline.session import concurrently, new_run_dir
from touchline.sources import sinks
from touchline.sources.keyed_tables import KeyedTable
from touchline.streaming.jobs import merged_table

TOTALS = ["rows", "goals", "assists", "mins", "timed", "hat_tricks"]
TOTALS_SCHEMA = f"player_id long, {', '.join(f'{name} long' for name in TOTALS)}"
MOVES_SCHEMA = "player_id long, country string, trans_date date, n long"


def contributed(stats: DataFrame) -> DataFrame:
    """Per player what appearance rows add to the totals, each row ``n`` times."""
    def times(value: str):
        return F.coalesce(F.sum(F.col("n") * F.expr(value)), F.lit(0))

    return (stats.where(F.col("player_id").isNotNull()).groupBy("player_id")
            .agg(F.sum("n").alias("rows"), *[times(value).alias(name) for name, value in (
                ("goals", "goals"), ("assists", "assists"), ("mins", "mins_played"),
                ("timed", "int(mins_played IS NOT NULL)"), ("hat_tricks", "int(goals >= 3)"))]))


def changed_moves(transfers: KeyedTable, teams: KeyedTable, since: dict[str, int], until: dict[str, int]) -> DataFrame:
    """Moves to French and Italian clubs that were gained and lost, by player, country and date.

    Changed transfers meet the clubs as they are now.  Clubs that came to or left one of the
    countries meet the transfers as they were.
    """
    def tracked(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("country").isin(FRANCE, ITALY)).select(F.col("team_id").alias("to_team_id"), "country", F.col("n").alias("clubs"))

    def moves(rows: DataFrame, clubs: DataFrame) -> DataFrame:
        return (rows.where(F.col("player_id").isNotNull()).join(clubs, "to_team_id")
                .select("player_id", "country", "trans_date", (F.col("n") * F.col("clubs")).alias("n")))

    once = F.lit(1).cast("long")
    found = moves(transfers.changes(since.get("transfer_history"), until["transfer_history"]),
                  tracked(teams.rows(until["teams"]).withColumn("n", once)))
    if since and since["teams"] != until["teams"]:
        moved = tracked(teams.changes(since["teams"], until["teams"])).groupBy("to_team_id", "country").agg(F.sum("clubs").alias("clubs"))
        found = found.union(moves(transfers.rows(since["transfer_history"]).withColumn("n", once), moved.where("clubs != 0")))
    return found


def running_player_profile_stream(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, work: str | None = None) -> DataFrame:
    """The player profile over the stored tables merged with every line that has arrived.

    Equals ``player_profile`` over the merged tables.  Each call reads new feed files only, and of
    appearances and transfers only the key ranges that changed since the totals were last written.  A
    small marker names the totals in force and the table versions that they stand for, so a call that
    stopped half-way is made up for by the next.
    """
    work = work or new_run_dir(spark, "running_player_profile")
    specs = (PLAYERS, TEAMS, STATS, TRANSFERS)
    tables = dict(zip([spec.name for spec in specs], concurrently(*[partial(merged_table, spark, root, spec, work) for spec in specs]), strict=True))
    until = {name: table.versions()[-1] for name, table in tables.items()}
    done = sorted(map(int, sinks.list_dir(spark, f"{work}/profile/versions")))
    last = json.loads(sinks.read_marker(spark, f"{work}/profile/versions/{done[-1]}")) if done else {"folder": None, "tables": {}}
    if last["tables"] != until:
        folder = f"{work}/profile/totals/{uuid.uuid4().hex}"

        def kept(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{last['folder']}/{name}") if last["folder"] else spark.createDataFrame([], schema)

        added = contributed(tables[STATS.name].changes(last["tables"].get(STATS.name), until[STATS.name]))
        (kept("stats", TOTALS_SCHEMA).unionByName(added).groupBy("player_id").agg(*[F.sum(name).alias(name) for name in TOTALS])
         .where("rows != 0").write.parquet(f"{folder}/stats"))
        (kept("moves", MOVES_SCHEMA).unionByName(changed_moves(tables[TRANSFERS.name], tables[TEAMS.name], last["tables"], until))
         .groupBy("player_id", "country", "trans_date").agg(F.sum("n").alias("n")).where("n != 0").write.parquet(f"{folder}/moves"))
        last = {"folder": folder, "tables": until}
        sinks.write_marker(spark, f"{work}/profile/versions/{len(done)}", json.dumps(last))
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{last['folder']}/stats").select(
        "player_id", F.col("rows").alias("_rows"), F.col("goals").alias("_goals"), F.col("assists").alias("_assists"), F.col("mins").alias("_mins"),
        F.when(F.col("timed") > 0, F.col("mins") / F.col("timed")).alias("_avg_mins"), (F.col("hat_tricks") > 0).alias("_hat_trick"))
    moves = moves_by_player(spark.read.schema(MOVES_SCHEMA).parquet(f"{last['folder']}/moves"))
    return profile_from_aggregates(tables[PLAYERS.name].rows(), totals, moves, tables[TEAMS.name].rows(), as_of)
