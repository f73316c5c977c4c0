"""Data sketches with known error bounds for approximate queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.arrays import explode_records
from musterline.functions.times import utc_day, utc_week
from musterline.operators.events import character_events, logins
from musterline.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (50, 90, 99)
# Counters per top-k character. Keeps the count error below a tenth of the reporting threshold.
_COUNTERS_PER_REPORT = 50
# Five ids per 64-bit word, at five bits each, give a false positive rate of about 1%.
_IDS_PER_WORD = 5
_BITS_PER_ID = 5


def build_daily_login_summaries(
    events: DataFrame, receipts: DataFrame | None = None
) -> DataFrame:
    """Return the `logins` count and a HyperLogLog `sketch` of character ids per day and world.

    Each row includes a receipt: the `first_seq`, `last_seq` and `digest` of its logins. Logins that
    together match one of the earlier `receipts` are excluded. An input can therefore be safely
    replayed, unchanged or with later rows appended, but a partial replay would be double-counted.
    """
    group_keys = ["day", "world_id"]
    digest = F.bit_xor(F.xxhash64("seq", "ingest_ts", "character_id"))
    new_logins = logins(events).distinct().withColumn("day", utc_day("ingest_ts"))
    if receipts is not None:
        receipt = F.col("receipt")
        in_receipt_range = (
            (F.col("day") == receipt["day"])
            & (F.col("world_id") == receipt["world_id"])
            & F.col("seq").between(receipt["first_seq"], receipt["last_seq"])
        )
        matched_receipts = (
            new_logins.join(
                receipts.select(F.struct("*").alias("receipt")), in_receipt_range
            )
            .groupBy(receipt)
            .agg(digest.alias("digest"))
            .filter(F.col("digest") == receipt["digest"])
        )
        new_logins = new_logins.join(
            materialize(matched_receipts), in_receipt_range, "left_anti"
        )
    return new_logins.groupBy(*group_keys).agg(
        F.count("*").alias("logins"),
        F.hll_sketch_agg("character_id", _HLL_REGISTER_BITS).alias("sketch"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        digest.alias("digest"),
    )


def merge_summaries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge each `incoming` summary with the `stored` summary for the same day and world."""
    group_keys = ["day", "world_id"]
    return (
        stored.join(incoming, group_keys, "left_semi")
        .unionByName(incoming.select(stored.columns))
        .groupBy(*group_keys)
        .agg(F.sum("logins").alias("logins"), F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_active_characters(summaries: DataFrame) -> DataFrame:
    """Estimate distinct characters per day, week and month from daily summaries alone."""
    periods = explode_records(
        {"grain": "day", "period_start": F.col("day")},
        {"grain": "week", "period_start": F.trunc("day", "week")},
        {"grain": "month", "period_start": F.trunc("day", "month")},
    )
    return (
        summaries.select("*", periods)
        .groupBy("grain", "period_start", "world_id")
        .agg(
            F.sum("logins").alias("logins"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("characters"),
        )
    )


def estimate_session_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of closed sessions per world and week."""
    estimates = F.percentile_approx(
        "seconds", [p / 100 for p in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        sessions.filter(F.col("seconds").isNotNull())
        .groupBy("world_id", utc_week("start_ts").alias("week_start"))
        .agg(
            F.count("*").alias("sessions"),
            *[estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(_PERCENTILES)],
        )
    )


def find_heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all characters with at least `share` of a day's events, and none with under half that.

    Uses one frequent-items sketch per day instead of an exact count per day and character.
    """
    top_k = int(2 / share)
    top_characters = F.call_function(
        "approx_top_k",
        F.col("character_id"),
        F.lit(top_k),
        F.lit(top_k * _COUNTERS_PER_REPORT),
    )
    return (
        character_events(events)
        .select("seq", "character_id", utc_day("ingest_ts").alias("day"))
        .distinct()
        .groupBy("day")
        .agg(top_characters.alias("top"), F.count("*").alias("day_events"))
        .select("day", F.inline("top").alias("character_id", "events"), "day_events")
        .filter(F.col("events") >= 0.75 * share * F.col("day_events"))
    )


def build_bloom_filter(characters: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the `id` column, as a table of `words, word_no, bits`.

    All bits for an id fall in one word, so the filter is built with one aggregation, is probed with
    a single join, and never has to fit on one machine.
    """
    num_words = characters.count() // _IDS_PER_WORD + 1
    return characters.groupBy(
        F.lit(num_words).cast("bigint").alias("words"),
        _word_index("id", num_words).alias("word_no"),
    ).agg(F.bit_or(_bit_mask("id")).alias("bits"))


def probe_bloom_filter(events: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return a `maybe_known` flag for each character in the feed, with no false negatives."""
    metadata = bloom_filter.select("words").first()
    mask = _bit_mask("character_id")
    return (
        character_events(events)
        .select("character_id")
        .distinct()
        .withColumn(
            "word_no", _word_index("character_id", metadata.words if metadata else 1)
        )
        .join(bloom_filter, "word_no", "left")
        .select(
            "character_id",
            F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_known"),
        )
    )


def _word_index(column: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_words))


def _bit_mask(column: str) -> Column:
    positions = [F.hash(column, F.lit(i)).bitwiseAND(63) for i in range(_BITS_PER_ID)]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
