"""Streaming sessionization and idle alerts, for events that arrive ordered by `ingest_ts`, `seq`.

The state is kept in tables and each micro-batch runs the batch operators over it. Unlike a keyed
state function, this does not send all rows of a hot key, such as a stuck client, to a single task.
Each job tracks a high-water mark per character, and ignores redelivered rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterline.functions.times import HOUR, add_duration
from musterline.operators.events import latest_ingest_ts, presence_changes
from musterline.operators.sessions import TIME_ORDER, sessionize_changes
from musterline.operators.skew import lookup_join
from musterline.operators.timeline import Timeline, next_non_null
from musterline.sources.schemas import BIGINT, DOUBLE, TIMESTAMP, Table, table
from musterline.sources.scratch import materialize
from musterline.sources.store import Append, KeyFilter, Overwrite, Store, Upsert, Write
from musterline.streaming.runner import start

_LOGIN_FIELDS = {"login_seq": BIGINT, "character_id": BIGINT, "world_id": BIGINT}
_POSITION_FIELDS = {"character_id": BIGINT, "ingest_ts": TIMESTAMP, "seq": BIGINT}

CLOSED_SESSIONS = table(
    "closed_sessions",
    "login_seq",
    **_LOGIN_FIELDS,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
    seconds=DOUBLE,
)
OPEN_SESSIONS = table(
    "open_sessions", "character_id", **_LOGIN_FIELDS, start_ts=TIMESTAMP
)
SESSION_POSITIONS = table("session_positions", "character_id", **_POSITION_FIELDS)

IDLE_ALERTS = table("idle_alerts", "login_seq", **_LOGIN_FIELDS, alert_ts=TIMESTAMP)
WATCHED_LOGINS = table(
    "watched_logins", "character_id", **_LOGIN_FIELDS, start_ts=TIMESTAMP
)
ALERT_POSITIONS = table("alert_positions", "character_id", **_POSITION_FIELDS)


def stream_closed_sessions(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each session to `closed_sessions` when its logout arrives. Sessions never time out."""

    def build_writes(batch_df: DataFrame) -> list[Write]:
        changes, positions_upsert = _merge_with_open_logins(
            batch_df, store, OPEN_SESSIONS, SESSION_POSITIONS
        )
        sessions = materialize(sessionize_changes(changes))
        is_open = F.col("end_ts").isNull()
        return [
            Append(CLOSED_SESSIONS, sessions.filter(~is_open)),
            Overwrite(OPEN_SESSIONS, sessions.filter(is_open)),
            positions_upsert,
        ]

    return start(
        "sessions", events.drop("event_time"), store, build_writes, every=every
    )


def stream_idle_login_alerts(
    events: DataFrame,
    store: Store,
    idle_timeout: timedelta = 12 * HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Append to `idle_alerts` each login not followed by a login or logout within `idle_timeout`.

    Timeouts use the feed's ingestion time, which any event advances, including a heartbeat.
    """

    def build_writes(batch_df: DataFrame) -> list[Write]:
        changes, positions_upsert = _merge_with_open_logins(
            batch_df, store, WATCHED_LOGINS, ALERT_POSITIONS
        )
        deadline = add_duration("ingest_ts", idle_timeout)
        next_change = F.col("next_change")
        alert_candidates = materialize(
            Timeline.measure(changes, "character_id", TIME_ORDER)
            .scan(changes, next_change=next_non_null("ingest_ts"))
            .filter(
                F.col("is_login") & (next_change.isNull() | (next_change > deadline))
            )
            .select(
                F.col("seq").alias("login_seq"),
                "character_id",
                "world_id",
                F.col("ingest_ts").alias("start_ts"),
                deadline.alias("alert_ts"),
            )
        )
        is_overdue = F.coalesce(
            F.col("alert_ts") < latest_ingest_ts(batch_df), F.lit(False)
        )
        return [
            Append(IDLE_ALERTS, alert_candidates.filter(is_overdue)),
            Overwrite(WATCHED_LOGINS, alert_candidates.filter(~is_overdue)),
            positions_upsert,
        ]

    return start(
        "idle_logins", events.drop("event_time"), store, build_writes, every=every
    )


def _merge_with_open_logins(
    batch_df: DataFrame, store: Store, logins_table: Table, positions_table: Table
) -> tuple[DataFrame, Write]:
    """Return the union of stored open logins and unprocessed changes, and the positions upsert."""
    changes = presence_changes(batch_df, "world_id")
    position = F.struct(*TIME_ORDER)
    if store.holds(positions_table):
        stored_positions = store.read(
            positions_table, KeyFilter(changes, "character_id")
        )
        high_water_marks = stored_positions.select(
            "character_id", position.alias("read")
        )
        changes = materialize(
            lookup_join(changes, high_water_marks, "character_id", "left")
            .filter(F.col("read").isNull() | (position > F.col("read")))
            .drop("read")
        )
    new_positions = changes.groupBy("character_id").agg(F.max(position).alias("read"))
    logins = store.read(logins_table).withColumnsRenamed(
        {"login_seq": "seq", "start_ts": "ingest_ts"}
    )
    return (
        changes.unionByName(logins.withColumn("is_login", F.lit(True))),
        Upsert(positions_table, new_positions.select("character_id", "read.*")),
    )
