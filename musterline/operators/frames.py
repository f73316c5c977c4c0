"""Decode raw feed frames into typed events, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.functions.variants import (
    any_non_string,
    pushdown_barrier,
    is_object,
    is_present,
    extract_fields,
    text,
    try_parse_bigint,
)
from musterline.operators.events import NO_CHARACTER

EVENT = "event"
HEARTBEAT = "no_character"

_PAYLOAD_FIELDS = ("character_id", "event_name", "timestamp", "world_id")

# Fast path: the feed sends nearly every event in this format. A match guarantees valid JSON with no
# escape sequences, at a fraction of the cost of parsing.
_CANONICAL_FRAME_PATTERN = (
    r'\A\{"payload":\{"character_id":"\w*","event_name":"\w*","timestamp":"\w*","world_id":"\w*"\},'
    r'"service":"\w*","type":"\w*"\}\z'
)
# Index of each payload value after splitting a canonical frame on double quotes.
_CANONICAL_FIELD_POSITIONS = dict(zip(_PAYLOAD_FIELDS, (5, 9, 13, 17)))


def classify_frames(frames: DataFrame) -> DataFrame:
    """Decode each frame once and add an `outcome` column. Malformed frames never raise.

    The outcome is `event`, `no_character` (a heartbeat or notice) or the first of `bad_json`,
    `bad_character_id` and `bad_world_id` that applies. Only rejected rows keep the raw `frame`.
    """
    frame = F.col("frame")
    tokens = F.col("pieces")
    payload = F.col("payload")
    is_canonical = tokens.isNotNull()
    structure_outcome = (
        F.when(any_non_string(payload[name] for name in _PAYLOAD_FIELDS), "bad_json")
        .when(is_canonical | payload.isNotNull(), None)
        .when(is_object("json") & ~is_present("json", "$.payload"), HEARTBEAT)
        .otherwise("bad_json")
    )
    id_outcome = (
        F.when(F.col("character_id").isNull(), "bad_character_id")
        .when(F.col("world_id").isNull(), "bad_world_id")
        .when(F.col("character_id") == NO_CHARACTER, HEARTBEAT)
        .otherwise(EVENT)
    )
    payload_columns = {
        name: F.coalesce(tokens[index], text(payload[name]))
        for name, index in _CANONICAL_FIELD_POSITIONS.items()
    }
    return (
        frames.withColumn(
            "pieces", F.when(frame.rlike(_CANONICAL_FRAME_PATTERN), F.split(frame, '"'))
        )
        .withColumn("json", F.when(~is_canonical, F.try_parse_json(frame)))
        .withColumn("payload", extract_fields("json", _PAYLOAD_FIELDS, "$.payload"))
        .withColumns(payload_columns)
        .withColumns(
            {
                name: try_parse_bigint(F.col(name))
                for name in ("character_id", "world_id")
            }
        )
        .withColumn("outcome", F.coalesce(structure_outcome, id_outcome))
        .withColumn("frame", F.when(~F.col("outcome").isin(EVENT, HEARTBEAT), frame))
        .withColumnRenamed("timestamp", "event_time")
        .select(
            "seq",
            "ingest_ts",
            pushdown_barrier(
                "outcome", "character_id", "event_name", "event_time", "world_id"
            ),
            "frame",
        )
    )


def accepted_events(classified: DataFrame) -> DataFrame:
    """Return the typed events from classified frames, without deduplicating."""
    return classified.filter(F.col("outcome") == EVENT).select(
        "seq", "ingest_ts", "character_id", "event_name", "event_time", "world_id"
    )


def rejected_frames(classified: DataFrame) -> DataFrame:
    """Return the deduplicated frames that failed to decode, with the rejection `reason`."""
    return (
        classified.filter(~F.col("outcome").isin(EVENT, HEARTBEAT))
        .select("seq", "frame", F.col("outcome").alias("reason"))
        .distinct()
    )


def decode_events(frames: DataFrame) -> DataFrame:
    """Decode raw frames into typed events, for callers that do not quarantine rejected frames."""
    return accepted_events(classify_frames(frames))
