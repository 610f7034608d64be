"""The profile kept up from changes against a full rebuild after every delivery."""

import os

from pyspark.sql import functions as F
from touchline.operators import merge
from touchline.schemas import PLAYERS, STATS, TEAMS, TRANSFERS
from touchline.sources.keyed_tables import KeyedTable
from touchline.streaming.running_profile import running_player_profile_stream

USED = [PLAYERS, STATS, TRANSFERS, TEAMS]


def test_changes_between_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "teams"), TEAMS)
    rows = spark.range(100).select(*[(F.col("id") if c == "team_id" else F.lit(None)).cast(TEAMS.schema[c].dataType).alias(c) for c in TEAMS.columns])
    table.create(rows, rows_per_bucket=10)
    sent = F.struct(F.lit(1).alias("snapshot_id"), F.col("team_id").alias("line_no")).alias("sent")
    same, renamed, new = rows.where("team_id = 11"), rows.where("team_id = 12").withColumn("team_name", F.lit("b")), \
        rows.where("team_id = 13").withColumn("team_id", F.lit(500).cast("long"))
    table.upsert(same.union(renamed).union(new).select("*", sent), 1)
    found = {(row["team_id"], row["team_name"], row["n"]) for row in table.changes(0, 1).collect()}
    assert found == {(12, None, -1), (12, "b", 1), (500, None, 1)}
    assert len(table.changes(0, 1).inputFiles()) == 3
    assert table.changes(None, 1).count() == 101 and table.rows(0).count() == 100
