"""Validate raw frames and responses, and load them into typed or quarantine tables.

Rows are inserted only if their key is absent, so ingestion is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from musterline.operators.frames import (
    accepted_events,
    classify_frames,
    rejected_frames,
)
from musterline.operators.responses import (
    decode_responses,
    extract_profile_defects,
    extract_profiles,
    get_voided_responses,
)
from musterline.sources.schemas import (
    PLAYER_EVENTS,
    PROFILE_DEFECTS,
    PROFILES,
    REJECTED_FRAMES,
    VOIDED_RESPONSES,
)
from musterline.sources.scratch import materialize, scratch_scope
from musterline.sources.store import InsertIfAbsent, Store, Write


def sift_frames(frames: DataFrame) -> tuple[DataFrame, list[Write]]:
    """Parse frames once; return the accepted events and the writes that quarantine rejects."""
    classified = materialize(classify_frames(frames))
    return accepted_events(classified), [
        InsertIfAbsent(REJECTED_FRAMES, rejected_frames(classified))
    ]


def ingest_responses(responses: DataFrame) -> tuple[DataFrame, list[Write]]:
    """Parse responses once; return their profiles and the writes that record every defect."""
    decoded = materialize(decode_responses(responses))
    return extract_profiles(decoded), [
        InsertIfAbsent(VOIDED_RESPONSES, get_voided_responses(responses, decoded)),
        InsertIfAbsent(PROFILE_DEFECTS, extract_profile_defects(decoded)),
    ]


@scratch_scope()
def ingest_frames(store: Store, frames: DataFrame) -> None:
    """Insert parsed events into `player_events` and malformed frames into `rejected_frames`."""
    events, quarantine_writes = sift_frames(frames)
    store.commit([InsertIfAbsent(PLAYER_EVENTS, events.distinct()), *quarantine_writes])


@scratch_scope()
def ingest_profiles(store: Store, responses: DataFrame) -> None:
    """Insert response records into `profiles`, `profile_defects` and `voided_responses`."""
    valid_profiles, quarantine_writes = ingest_responses(responses)
    store.commit([InsertIfAbsent(PROFILES, valid_profiles), *quarantine_writes])
