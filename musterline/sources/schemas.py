"""Schema and key definitions for all input and output tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Lossless casts for types used in database exports. Timestamps without a zone are treated as UTC.
_TYPE_WIDENINGS = {"int": "bigint", "timestamp_ntz": "timestamp"}


class SchemaError(ValueError):
    """Raised when data violates a table's schema or key constraints."""


@dataclass(frozen=True, eq=False)
class Table:
    name: str
    key: tuple[str, ...]
    schema: StructType
    looked_up_by: str | None = None

    @property
    def sort_column(self) -> str:
        """The column that a store uses for sorting and for key lookups."""
        return self.looked_up_by or self.key[0]

    def check(self, actual_schema: StructType) -> None:
        """Raise `SchemaError` on a missing or incompatible column. Extra columns are ignored."""
        types = {field.name: field.dataType.simpleString() for field in actual_schema}
        for field in self.schema:
            expected = field.dataType.simpleString()
            actual = types.get(field.name, "missing")
            if expected not in (actual, _TYPE_WIDENINGS.get(actual)):
                raise SchemaError(
                    f"{self.name}.{field.name} must be {expected} but is {actual}"
                )


def table(
    name: str, key: str, lookup_key: str | None = None, /, **columns: DataType
) -> Table:
    """Define a table. `key` is a space-separated list of its key columns."""
    fields = [StructField(column, data_type) for column, data_type in columns.items()]
    return Table(name, tuple(key.split()), StructType(fields), lookup_key)


# Landing tables. Delivery is at-least-once, so rows with the same key are exact duplicates.

FEED_FRAMES = table("feed_frames", "seq", seq=BIGINT, ingest_ts=TIMESTAMP, frame=STRING)
PLAYER_EVENTS = table(
    "player_events",
    "seq",
    seq=BIGINT,
    ingest_ts=TIMESTAMP,
    character_id=BIGINT,
    event_name=STRING,
    event_time=STRING,
    world_id=BIGINT,
)
PROFILE_RESPONSES = table(
    "profile_responses",
    "response_id",
    response_id=BIGINT,
    valid_from=TIMESTAMP,
    body=STRING,
)
PROFILE_VERSIONS = table(
    "profile_versions",
    "version_id",
    version_id=BIGINT,
    character_id=BIGINT,
    valid_from=TIMESTAMP,
    name=STRING,
    faction_id=BIGINT,
    world_id=BIGINT,
    outfit_id=BIGINT,
    outfit_alias=STRING,
    outfit_name=STRING,
    leader_character_id=BIGINT,
    member_count=BIGINT,
    outfit_id_merged=BIGINT,
    time_created=BIGINT,
)
LOOKUP_CALLS = table(
    "lookup_calls",
    "call_id",
    call_id=BIGINT,
    called_at=TIMESTAMP,
    character_ids=ArrayType(BIGINT),
    error_text=STRING,
)
SERVICE_LOG = table(
    "service_log",
    "entry_id",
    entry_id=BIGINT,
    logged_at=TIMESTAMP,
    kind=STRING,
    detail=STRING,
)

# Tracker state tables. Keys are unique and non-null.

ONLINE_PLAYERS = table("online_players", "character_id", character_id=BIGINT)
CHARACTER_NAMES = table(
    "character_names", "id", id=BIGINT, name=STRING, faction_id=BIGINT, world_id=BIGINT
)
CHARACTER_OUTFIT = table(
    "character_outfit",
    "character_id",
    character_id=BIGINT,
    outfit_id=BIGINT,
    updated=TIMESTAMP,
)
OUTFIT_NAMES = table(
    "outfit_names",
    "id",
    id=BIGINT,
    alias=STRING,
    name=STRING,
    faction_id=BIGINT,
    world_id=BIGINT,
)
FACTION_NAMES = table("faction_names", "id", id=BIGINT, name=STRING, tag=STRING)
WORLD_NAMES = table("world_names", "id", id=BIGINT, name=STRING)

CACHE_TABLES = (CHARACTER_NAMES, CHARACTER_OUTFIT, OUTFIT_NAMES)
LIST_TABLES = (FACTION_NAMES, WORLD_NAMES)
STATE_TABLES = (ONLINE_PLAYERS, *CACHE_TABLES, *LIST_TABLES)

# Tables written by multiple jobs.

PRESENCE = table(
    "presence",
    "character_id",
    character_id=BIGINT,
    online=BOOLEAN,
    last_seq=BIGINT,
    last_ts=TIMESTAMP,
)
PROFILES = table(
    "profiles",
    "response_id pos",
    "character_id",
    response_id=BIGINT,
    pos=INT,
    valid_from=TIMESTAMP,
    character_id=BIGINT,
    name=STRING,
    faction_id=BIGINT,
    world_id=BIGINT,
    outfit_id=BIGINT,
    outfit_alias=STRING,
    outfit_name=STRING,
)
PROFILE_DEFECTS = table(
    "profile_defects",
    "response_id pos defect",
    response_id=BIGINT,
    pos=INT,
    defect=STRING,
    voids=BOOLEAN,
)
REJECTED_FRAMES = table(
    "rejected_frames", "seq", seq=BIGINT, frame=STRING, reason=STRING
)
VOIDED_RESPONSES = table(
    "voided_responses",
    "response_id",
    response_id=BIGINT,
    valid_from=TIMESTAMP,
    body=STRING,
    reason=STRING,
)

# Report outputs persisted for reuse.

PLAY_SESSIONS = table(
    "play_sessions",
    "login_seq",
    login_seq=BIGINT,
    character_id=BIGINT,
    world_id=BIGINT,
    start_ts=TIMESTAMP,
    logout_seq=BIGINT,
    end_ts=TIMESTAMP,
    seconds=DOUBLE,
)
LOGIN_SUMMARIES = table(
    "login_summaries",
    "day world_id",
    day=DateType(),
    world_id=BIGINT,
    logins=BIGINT,
    sketch=BinaryType(),
)
LOGIN_RECEIPTS = table(
    "login_receipts",
    "day world_id digest",
    day=DateType(),
    world_id=BIGINT,
    digest=BIGINT,
    first_seq=BIGINT,
    last_seq=BIGINT,
)
CHARACTER_FILTER = table(
    "character_filter", "word_no", words=BIGINT, word_no=BIGINT, bits=BIGINT
)
