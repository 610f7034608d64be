"""Ingest, merge and quality jobs: the building blocks of one refresh.

Every job reads stored tables and feeds below a root folder and returns a
DataFrame; the refresh job composes the same functions and writes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import merge, quality
from touchline.schemas import ENTITIES, MATCHES, PLAYERS, RECORD_COUNT_ORDER, STATS, TEAMS, \
    TRANSFERS, EntitySpec
from touchline.session import ensure_checkpoint_dir
from touchline.sources import feeds
from touchline.sources.tables import read_table

DEFAULT_SNAPSHOT = 1


def _feed(spark: SparkSession, root: str, spec: EntitySpec) -> DataFrame:
    return read_table(spark, root, spec.feed)


# Ingest ----------------------------------------------------------------------------------

def ingest_job(spec: EntitySpec):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return feeds.ingest(_feed(spark, root, spec), spec)
    job.__name__ = f"ingest_{spec.feed}"
    job.__doc__ = f"Parsed lines of {spec.feed}, all snapshots; bad lines dropped."
    return job


ingest_team_feed = ingest_job(TEAMS)
ingest_player_feed = ingest_job(PLAYERS)
ingest_match_feed = ingest_job(MATCHES)
ingest_stat_feed = ingest_job(STATS)
ingest_transfer_feed = ingest_job(TRANSFERS)


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every field of every feed line that stops the line from loading."""
    return feeds.all_rejects({e.feed: _feed(spark, root, e) for e in ENTITIES})


def stat_feed_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """Per (snapshot, stat key) the values of the latest parsed line."""
    parsed = feeds.ingest(_feed(spark, root, STATS), STATS)
    last = feeds.keep_last(parsed, "stat_id")
    return last.select("snapshot_id", "stat_id", "line_no",
                       *[c for c in STATS.columns if c != "stat_id"])


def key_conflicts(parsed: DataFrame, key: str) -> DataFrame:
    """snapshot_id, key_id, lines, versions and last_line_no of keys on two or more parsed lines.

    Only keys are shuffled to find the repeated ones.  Their lines are then grouped by all values
    first, so a key with very many equal lines is collapsed before the shuffle.
    """
    repeated = parsed.groupBy("snapshot_id", key).count().filter(F.col("count") >= 2).select("snapshot_id", key)
    values = [c for c in parsed.columns if c != "line_no"]
    versions = (parsed.join(repeated, ["snapshot_id", key], "left_semi")
                .groupBy(*values).agg(F.count(F.lit(1)).alias("_lines"), F.max("line_no").alias("_last")))
    return versions.groupBy("snapshot_id", F.col(key).alias("key_id")).agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("versions"), F.max("_last").alias("last_line_no"))


def feed_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys sent more than once in a snapshot, how many versions, and the winning line."""
    parts = []
    for spec in ENTITIES:
        parsed = feeds.ingest(_feed(spark, root, spec), spec).select("snapshot_id", "line_no", *spec.columns)
        parts.append(key_conflicts(parsed, spec.key).select(F.lit(spec.feed).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, parts)


# Merge -----------------------------------------------------------------------------------

def upserted(spark: SparkSession, root: str, spec: EntitySpec,
             snapshot_id: int = DEFAULT_SNAPSHOT) -> DataFrame:
    stored = read_table(spark, root, spec.name)
    return merge.upsert(stored, feeds.incoming(_feed(spark, root, spec), spec, snapshot_id), spec.key)


def upsert_job(spec: EntitySpec):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return upserted(spark, root, spec)
    job.__name__ = f"upsert_{spec.name}"
    job.__doc__ = f"{spec.name} merged with snapshot 1 of {spec.feed}."
    return job


upsert_teams = upsert_job(TEAMS)
upsert_players = upsert_job(PLAYERS)
upsert_match_results = upsert_job(MATCHES)
upsert_player_stats = upsert_job(STATS)
upsert_transfers = upsert_job(TRANSFERS)


def player_change_history(spark: SparkSession, root: str,
                          snapshot_id: int = DEFAULT_SNAPSHOT) -> DataFrame:
    """Old image of each stored player the snapshot deletes or updates."""
    feed = _feed(spark, root, PLAYERS)
    return merge.change_history(read_table(spark, root, "players"),
                                feeds.incoming(feed, PLAYERS, snapshot_id), "player_id",
                                feeds.snapshot_time(feed, snapshot_id))


def team_change_history(spark: SparkSession, root: str, snapshot_id: int = DEFAULT_SNAPSHOT,
                        width: int = merge.RANGE_WIDTH) -> DataFrame:
    """Old image of each stored team the snapshot deletes or updates.

    Extracts of teams repeat nearly all rows, so only key ranges whose digests differ are joined.
    """
    feed = _feed(spark, root, TEAMS)
    ensure_checkpoint_dir(spark)
    incoming = feeds.incoming(feed, TEAMS, snapshot_id).checkpoint()
    stored, sent = merge.in_changed_ranges(read_table(spark, root, "teams"), incoming, "team_id", width)
    return merge.change_history(stored, sent, "team_id", feeds.snapshot_time(feed, snapshot_id))


def player_changed_columns(spark: SparkSession, root: str,
                           snapshot_id: int = DEFAULT_SNAPSHOT) -> DataFrame:
    """For each updated player, the names of the columns that changed."""
    feed = _feed(spark, root, PLAYERS)
    return merge.changed_columns(read_table(spark, root, "players"),
                                 feeds.incoming(feed, PLAYERS, snapshot_id), "player_id")


def snapshot_changes(spark: SparkSession, root: str,
                     snapshot_id: int = DEFAULT_SNAPSHOT) -> DataFrame:
    """Inserted, updated and (for full extracts) absent keys of one snapshot, per entity."""
    parts = []
    for spec in ENTITIES:
        inc = feeds.incoming(_feed(spark, root, spec), spec, snapshot_id)
        ch = merge.classify_changes(read_table(spark, root, spec.name), inc, spec.key,
                                    report_absent=spec.full_extract)
        parts.append(ch.select(F.lit(spec.name).alias("entity"), "key_id", "change"))
    return reduce(DataFrame.unionByName, parts)


def players_absent_from_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Stored players that no parsed line of any player snapshot mentions."""
    mentioned = feeds.ingest(_feed(spark, root, PLAYERS), PLAYERS).select("player_id")
    return (read_table(spark, root, "players")
            .join(mentioned, on="player_id", how="left_anti")
            .select("player_id", "team_id", "player_name"))


# Quality ---------------------------------------------------------------------------------

def transfer_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Transfers whose player is null or unknown, with the reason text."""
    _, orphans = quality.split_orphans(read_table(spark, root, "transfer_history"),
                                       read_table(spark, root, "players"), "player_id", "player_id",
                                       quality.PLAYER_FK_REASON)
    return orphans


def stat_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Appearance rows whose player is null or unknown, with the reason text."""
    _, orphans = quality.split_orphans(read_table(spark, root, "player_stats"),
                                       read_table(spark, root, "players"), "player_id", "player_id",
                                       quality.PLAYER_FK_REASON)
    return orphans


def stat_match_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Appearance rows whose match is null or unknown (the optional match check)."""
    _, orphans = quality.split_orphans(read_table(spark, root, "player_stats"),
                                       read_table(spark, root, "match_results"), "match_id", "match_id",
                                       quality.MATCH_FK_REASON)
    return orphans


def oversized_squads(spark: SparkSession, root: str, limit: int = quality.SQUAD_LIMIT) -> DataFrame:
    """Teams with more than ``limit`` players; nothing is removed."""
    return quality.oversized_groups(read_table(spark, root, "teams"),
                                    read_table(spark, root, "players"), "team_id", limit)


def squad_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Players per non-null current team id."""
    return quality.group_sizes(read_table(spark, root, "players"), "team_id")


def card_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per (stat row, broken card rule), counts unrepaired."""
    return quality.rule_violations(read_table(spark, root, "player_stats"), quality.card_rules())


def repair_cards(spark: SparkSession, root: str) -> DataFrame:
    """All appearance rows with card counts repaired."""
    return quality.repair_cards(read_table(spark, root, "player_stats"))


def cleaning_findings(transfers: DataFrame, stats: DataFrame, players: DataFrame,
                      teams: DataFrame, squad_limit: int = quality.SQUAD_LIMIT) -> dict[str, DataFrame]:
    """Error tables of one cleaning pass, keyed by table name."""
    valid_tr, tr_orphans = quality.split_orphans(transfers, players, "player_id", "player_id",
                                                 quality.PLAYER_FK_REASON)
    valid_st, st_orphans = quality.split_orphans(stats, players, "player_id", "player_id",
                                                 quality.PLAYER_FK_REASON)
    cards = quality.rule_violations(valid_st, quality.card_rules())
    squads = quality.oversized_groups(teams, players, "team_id", squad_limit)
    return {
        "valid_transfers": valid_tr,
        "valid_stats": valid_st,
        "transfer_history_errors": tr_orphans,
        "stat_orphans": st_orphans,
        "card_violations": cards,
        "player_stats_errors": st_orphans.unionByName(cards),
        "teams_errors": squads,
    }


def cleaning_log_of(findings: dict[str, DataFrame]) -> DataFrame:
    return quality.log_records([
        (findings["transfer_history_errors"], "trans_id", TRANSFERS.label),
        (findings["stat_orphans"], "stat_id", STATS.label),
        (findings["teams_errors"], "team_id", TEAMS.label),
        (findings["card_violations"], "stat_id", STATS.label),
    ])


def cleaning_log(spark: SparkSession, root: str) -> DataFrame:
    """One audit record per finding across transfers, stats and teams."""
    t = {n: read_table(spark, root, n) for n in ("transfer_history", "player_stats", "players", "teams")}
    return cleaning_log_of(cleaning_findings(t["transfer_history"], t["player_stats"], t["players"],
                                             t["teams"]))


def record_counts(spark: SparkSession, root: str, snapshot_id: int = DEFAULT_SNAPSHOT) -> DataFrame:
    """Incoming line counts against stored row counts after merge and quarantine.

    Only keys are merged, and the player of transfers and stats, which decides on quarantine.
    """
    players = read_table(spark, root, "players")
    pairs = []
    for spec in RECORD_COUNT_ORDER:
        checked = spec in (TRANSFERS, STATS)
        needed = [spec.key, "player_id"] if checked else [spec.key]
        feed = _feed(spark, root, spec)
        lines = feed.filter(F.col("snapshot_id") == snapshot_id)
        merged = merge.upsert(read_table(spark, root, spec.name).select(*needed),
                              feeds.incoming(feed, spec, snapshot_id).select(*needed), spec.key)
        if checked:
            merged, _ = quality.split_orphans(merged, players, "player_id", "player_id",
                                              quality.PLAYER_FK_REASON)
        pairs.append((spec.label, lines, merged))
    return quality.record_counts(pairs)


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row, null and distinct counts for every column of the five stored tables."""
    parts = [quality.column_profile(read_table(spark, root, e.name), e.name) for e in ENTITIES]
    return reduce(DataFrame.unionByName, parts)
