"""Index service log timestamps and assign events to the intervals between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.arrays import constant_array
from musterline.functions.times import floor_div
from musterline.functions.variants import pushdown_barrier
from musterline.operators.events import latest
from musterline.operators.skew import lookup_join
from musterline.operators.timeline import count_leading, assign_row_numbers
from musterline.sources.scratch import materialize

# Kinds of service log entries.
SCRAPE = "scrape"
START = "start"
CONNECT = "connect"
OUTAGE_START_KINDS = ("disconnect", "stop")

# Number of children per node in the timestamp search tree.
FAN_OUT = 128
# Broadcast a tree level if it holds at most this many timestamps.
_BROADCAST_INSTANTS = 1_000_000


def get_log_timestamps(service_log: DataFrame, *kinds: str) -> DataFrame:
    """Return the distinct `logged_at` timestamps for entries of the given kinds."""
    return service_log.filter(F.col("kind").isin(*kinds)).select("logged_at").distinct()


def get_latest_start_time(service_log: DataFrame) -> Column:
    """Return the tracker's latest start time as a literal, or null if it never started."""
    return latest(service_log.filter(F.col("kind") == START), "logged_at")


def find_outages(service_log: DataFrame) -> DataFrame:
    """Return `lost_at, back_at` per outage, from the first disconnect or stop to the next connect.

    An ongoing outage has a null `back_at`.
    """
    connects = TimestampIndex(get_log_timestamps(service_log, CONNECT))
    return materialize(
        connects.place(
            get_log_timestamps(service_log, *OUTAGE_START_KINDS), "logged_at"
        )
        .groupBy("tick")
        .agg(F.min("logged_at").alias("lost_at"))
        .join(connects.rows, "tick", "left")
        .select("lost_at", F.col("sample_ts").alias("back_at"))
    )


def build_scrape_index(service_log: DataFrame) -> TimestampIndex:
    """Build an index of the timestamps at which the gauges were scraped."""
    return TimestampIndex(get_log_timestamps(service_log, SCRAPE))


class TimestampIndex:
    """An index over distinct timestamps: `rows` holds `sample_ts` and its zero-based `tick`.

    Lookups use a search tree whose nodes split the timestamps by count, so each row visits one node
    per level no matter how unevenly the timestamps are spaced.
    """

    def __init__(self, times: DataFrame):
        self.rows, self.count = assign_row_numbers(
            times.toDF("sample_ts"), ["sample_ts"], "tick"
        )
        self._strides = [1]
        while self._strides[0] * FAN_OUT <= self.count:
            self._strides.insert(0, self._strides[0] * FAN_OUT)
        self._root = sorted(
            row.cut for row in self._cuts(self._strides.pop(0)).collect()
        )

    @property
    def last_tick(self) -> Column:
        return F.lit(self.count - 1).cast("bigint")

    def place(
        self, rows: DataFrame, ts: str = "ingest_ts", name: str = "tick"
    ) -> DataFrame:
        """Add the tick of the first timestamp at or after `ts`, or `count` if there is none."""

        def is_before(split_point: Column) -> Column:
            return split_point < F.unix_micros(ts)

        root = constant_array(self._root)
        indexed = count_leading(rows, "_child", root, len(self._root), is_before)
        node = F.col("_child").cast("bigint")
        for stride in self._strides:
            split_points = F.sort_array(F.collect_list("cut")).alias("_cuts")
            level = self._cuts(stride).groupBy("_node").agg(split_points)
            indexed = indexed.withColumn("_node", node).drop("_cuts")
            if self.count // stride <= _BROADCAST_INSTANTS:
                indexed = indexed.join(F.broadcast(level), "_node", "left")
            else:
                indexed = lookup_join(indexed, level, "_node", "left")
            indexed = count_leading(
                indexed, "_child", F.col("_cuts"), FAN_OUT - 1, is_before
            )
            node = F.col("_node") * FAN_OUT + F.col("_child")
        # Block predicate pushdown: a filter expression would triple in size at each search step.
        indexed = indexed.withColumn(name, F.when(F.isnotnull(ts), node))
        return indexed.select(*rows.columns, pushdown_barrier(name))

    def spans(self, rows: DataFrame, start: str, end: str) -> DataFrame:
        """Add the tick range, `tick` to `last`, within `[start, end)`. A null `end` is unbounded."""
        indexed = self.place(self.place(rows, start), end, "last")
        return indexed.withColumn("last", F.coalesce(F.col("last") - 1, self.last_tick))

    def as_lookup(self, table: DataFrame) -> DataFrame:
        """Broadcast `table` if the index is small, else sort-merge; never broadcast the other side."""
        return table.hint("broadcast" if self.count <= _BROADCAST_INSTANTS else "merge")

    def _cuts(self, stride: int) -> DataFrame:
        """Return the split points that divide each `_node` into children of `stride` timestamps."""
        tick, node_size = F.col("tick"), stride * FAN_OUT
        return self.rows.filter(
            ((tick + 1) % stride == 0) & ((tick + 1) % node_size != 0)
        ).select(
            floor_div(tick, node_size).alias("_node"),
            F.unix_micros("sample_ts").alias("cut"),
        )
