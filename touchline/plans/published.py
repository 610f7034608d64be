"""Query the cleaned tables of a published refresh by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.plans import analytics, refresh
from touchline.schemas import ENTITIES, PLAYERS
from touchline.session import new_run_dir
from touchline.sources import feeds
from touchline.sources.tables import read_table, register_views

CARDS_BY_POSITION = """
select p.position, count(distinct s.player_id) as players,
       sum(s.yellow_cards) as yellow_cards, sum(s.red_cards) as red_cards
from (select player_id, sum(yellow_cards) as yellow_cards, sum(red_cards) as red_cards
      from cleaned_player_stats group by player_id) s
join cleaned_players p on p.player_id = s.player_id
group by p.position
"""


def open_cleaned(spark: SparkSession, store_root: str, snapshot_id: int | None = None) -> dict[str, DataFrame]:
    """Cleaned tables of one published snapshot, the latest by default, also as views for ``spark.sql``.

    The views are named ``cleaned_`` and the table, that of the matches also ``cleaned_matches``.  They stay readable while later snapshots are
    published, because a refresh never overwrites files.
    """
    published = refresh.Store(store_root).published(spark)
    chosen = max(published, default=None) if snapshot_id is None else snapshot_id
    if chosen not in published:
        raise ValueError(f"no published snapshot {'' if chosen is None else chosen} in {store_root}")
    paths = refresh.output_paths(spark, published[chosen])
    tables = {f"cleaned_{e.name}": spark.read.schema(e.schema).parquet(paths[f"cleaned_{e.name}"]) for e in ENTITIES}
    register_views(tables | {"cleaned_matches": tables["cleaned_match_results"]})
    return tables


def cleaned_cards_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Players and their repaired card counts per position, after a refresh with snapshot 1."""
    store = new_run_dir(spark, "cleaned")
    refresh.refresh(spark, root, root, store, 1)
    open_cleaned(spark, store)
    return spark.sql(CARDS_BY_POSITION)


def league_reports(spark: SparkSession, as_of: Column) -> dict[str, DataFrame]:
    """The eight league reports over the views that ``open_cleaned`` registers."""
    teams, players, matches, stats, transfers = (
        spark.table(f"cleaned_{name}") for name in ("teams", "players", "matches", "player_stats", "transfer_history"))
    return {
        "top_scorers": analytics.top_scorers(stats, players),
        "top_contributors": analytics.top_contributors(stats, players),
        "most_minutes": analytics.most_minutes(stats, players),
        "minutes_split": analytics.minutes_split(players, stats),
        "team_average_age": analytics.team_average_age(players, teams, as_of),
        "team_wins": analytics.team_wins(matches, teams),
        "top_transfers": analytics.top_transfers(transfers, players, teams),
        "team_clean_sheets": analytics.team_clean_sheets(matches, teams),
    }


def as_fields(report: DataFrame) -> Column:
    """A row's values as text, in column order; fractions with two decimals."""
    fractions = (T.DoubleType, T.DecimalType)
    return F.array(*[(F.col(f.name).cast("decimal(38,2)") if isinstance(f.dataType, fractions) else F.col(f.name)).cast("string")
                     for f in report.schema])


def cleaned_table_reports(spark: SparkSession, root: str, snapshot_id: int = 1) -> DataFrame:
    """Every row of the eight league reports on the tables that a refresh has cleaned.

    Ages are those on the day, in UTC, on which the snapshot arrived.
    """
    store = new_run_dir(spark, "reports")
    refresh.refresh(spark, root, root, store, snapshot_id)
    open_cleaned(spark, store, snapshot_id)
    arrived = feeds.snapshot_time(read_table(spark, root, PLAYERS.feed), snapshot_id)
    reports = league_reports(spark, F.to_date(F.to_utc_timestamp(arrived, F.current_timezone())))
    return reduce(DataFrame.union, [report.select(F.lit(name).alias("report"), as_fields(report).alias("fields"))
                                    for name, report in reports.items()])
