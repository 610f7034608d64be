"""Table specifications: stored schemas, keys and the CSV header binding of each feed.

Each entity has a stored table (typed, one row per key) and a feed table that
carries incoming snapshot lines as raw text under the CSV's own header names.
A feed field binds to its canonical column by header name, never by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Field kinds used by the feed parser.
LONG, INT, TEXT, DATE, MONEY = "long", "int", "text", "date", "money"

_SPARK_TYPES = {
    LONG: T.LongType(),
    INT: T.IntegerType(),
    TEXT: T.StringType(),
    DATE: T.DateType(),
    MONEY: T.DecimalType(18, 2),
}


@dataclass(frozen=True)
class FeedField:
    header: str      # CSV header as the snapshot file writes it
    column: str      # canonical column name
    kind: str        # one of LONG, INT, TEXT, DATE, MONEY


@dataclass(frozen=True)
class EntitySpec:
    name: str                      # stored table name
    key: str                       # canonical key column
    feed: str                      # feed table name
    label: str                     # label used in the cleaning log and record counts
    fields: tuple[FeedField, ...]  # in stored column order, key first
    full_extract: bool             # snapshots list every row (teams, players)

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [f.column for f in self.fields if f.column != self.key]

    @property
    def key_header(self) -> str:
        return next(f.header for f in self.fields if f.column == self.key)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(f.column, _SPARK_TYPES[f.kind], f.column != self.key)
            for f in self.fields
        ])

    @property
    def feed_schema(self) -> T.StructType:
        return T.StructType(FEED_META.fields + [
            T.StructField(f.header, T.StringType(), True) for f in self.fields
        ])


# Leading columns every feed line carries.
FEED_META = T.StructType([
    T.StructField("snapshot_id", T.IntegerType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("snapshot_ts", T.TimestampType(), False),
])

TEAMS = EntitySpec(
    name="teams", key="team_id", feed="team_feed", label="Teams", full_extract=True,
    fields=(
        FeedField("TeamID", "team_id", LONG),
        FeedField("TeamName", "team_name", TEXT),
        FeedField("FoundedYear", "founded_year", INT),
        FeedField("HomeCity", "home_city", TEXT),
        FeedField("ManagerName", "manager_name", TEXT),
        FeedField("StadiumName", "stadium_name", TEXT),
        FeedField("StadiumCapacity", "stadium_capacity", INT),
        FeedField("Country", "country", TEXT),
    ),
)

PLAYERS = EntitySpec(
    name="players", key="player_id", feed="player_feed", label="Players", full_extract=True,
    fields=(
        FeedField("PlayerID", "player_id", LONG),
        FeedField("TeamID", "team_id", LONG),
        FeedField("Name", "player_name", TEXT),
        FeedField("Position", "position", TEXT),
        FeedField("DateOfBirth", "birthdate", DATE),
        FeedField("Nationality", "nationality", TEXT),
        FeedField("ContractUntil", "contract_until", DATE),
        FeedField("MarketValue", "market_value", MONEY),
    ),
)

MATCHES = EntitySpec(
    name="match_results", key="match_id", feed="match_feed", label="Matches", full_extract=False,
    fields=(
        FeedField("MatchID", "match_id", LONG),
        FeedField("Date", "match_date", DATE),
        FeedField("HomeTeamID", "home_team_id", LONG),
        FeedField("AwayTeamID", "away_team_id", LONG),
        FeedField("HomeTeamScore", "home_team_score", INT),
        FeedField("AwayTeamScore", "away_team_score", INT),
        FeedField("Stadium", "stadium", TEXT),
        FeedField("Referee", "referee", TEXT),
    ),
)

STATS = EntitySpec(
    name="player_stats", key="stat_id", feed="stat_feed", label="Player Stats", full_extract=False,
    fields=(
        FeedField("StatID", "stat_id", LONG),
        FeedField("PlayerID", "player_id", LONG),
        FeedField("MatchID", "match_id", LONG),
        FeedField("Goals", "goals", INT),
        FeedField("Assists", "assists", INT),
        FeedField("YellowCards", "yellow_cards", INT),
        FeedField("RedCards", "red_cards", INT),
        FeedField("MinutesPlayed", "mins_played", INT),
    ),
)

TRANSFERS = EntitySpec(
    name="transfer_history", key="trans_id", feed="transfer_feed", label="Player Transfers",
    full_extract=False,
    fields=(
        FeedField("TransferID", "trans_id", LONG),
        FeedField("PlayerID", "player_id", LONG),
        FeedField("FromTeamID", "from_team_id", LONG),
        FeedField("ToTeamID", "to_team_id", LONG),
        FeedField("TransferDate", "trans_date", DATE),
        FeedField("TransferFee", "trans_fee", MONEY),
        FeedField("ContractDuration", "contract_duration", INT),
    ),
)

# Parents before children: the order tables are loaded and published in.
ENTITIES: tuple[EntitySpec, ...] = (TEAMS, PLAYERS, MATCHES, STATS, TRANSFERS)
BY_NAME = {e.name: e for e in ENTITIES}
BY_FEED = {e.feed: e for e in ENTITIES}

# Order of the record-count report.
RECORD_COUNT_ORDER = (TRANSFERS, MATCHES, TEAMS, STATS, PLAYERS)
