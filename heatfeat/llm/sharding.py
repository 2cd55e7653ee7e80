"""Partition ordered groups of documents into shards, minimizing the size of the largest shard.

Shard capacity is found by binary search, checking each candidate by filling shards greedily. The
check only needs individual group sizes at shard boundaries, so the groups stay on the cluster and
the driver works with totals per key range, assuming a range can be split anywhere. This relaxation
can only underestimate the required capacity. Ranges that contain a boundary are re-aggregated at a
finer granularity until every boundary falls between two groups, at which point the capacity is both
feasible and minimal.

All row-level work uses the DataFrame API, and the texts are shuffled once.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatfeat.llm.corpus import pack_row_struct, stored_size
from heatfeat.sources.storage import SharedPath, materialize

# Key ranges collected per aggregation pass, or two per shard if that is more.
_RANGES_PER_PASS = 4096


class KeyRange(NamedTuple):
    """An inclusive range of group keys and the total size of its groups."""

    low: int
    high: int
    size: int


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    *,
    group: Column | None = None,
    lane_bytes: int = 4 << 20,
) -> DataFrame:
    """Add each document's ``size`` in bytes, ``shard`` and ``slot`` (its 0-based index there).

    ``group`` is an integer sort key, with nulls first. Documents with the same key go to the same
    shard. It defaults to a hash of the text, which co-locates identical texts and orders the rest
    pseudo-randomly. A group that exceeds the capacity gets its own shard and does not increase the
    capacity of the others. With few groups, trailing shards are empty. A null text has size 1.
    Slots have no gaps, and duplicate rows each get their own.

    Slots are ordered by a hash of ``doc_id`` and assigned in hash buckets (lanes) of about
    ``lane_bytes``, so no single task has to process an entire shard or group.
    """
    group = (
        F.xxhash64(F.coalesce("text", F.lit("")))
        if group is None
        else group.cast("long")
    )
    keyed = docs.select(
        pack_row_struct(docs, "size", "shard", "slot"),
        F.coalesce(group, F.lit(-(1 << 63))).alias("key"),
        stored_size().alias("size"),
        F.xxhash64("doc_id").alias("draw"),
    )
    sizes = materialize(keyed.drop("row"))
    shards = minimax_partition(sizes, num_shards)
    num_lanes = _lookup_by_range(
        shards, [str(math.ceil(s.size / lane_bytes)) for s in shards]
    )
    keys = {
        "shard": _lookup_by_range(
            shards, [str(shard_id) for shard_id in range(len(shards))]
        ),
        "lane": F.pmod("draw", num_lanes),
    }
    window = Window.partitionBy("shard").orderBy("lane")
    counts = sizes.withColumns(keys).groupBy(*keys).count()
    offsets = counts.select(
        *keys, (F.sum("count").over(window) - F.col("count")).alias("before")
    )
    lane_rank = F.row_number().over(Window.partitionBy(*keys).orderBy("draw", "key"))
    return (
        keyed.withColumns(keys)
        .join(materialize(offsets), list(keys), "left")
        .select(
            "row.*", "size", "shard", (F.col("before") + lane_rank - 1).alias("slot")
        )
    )


def write_shards(sharded: DataFrame, folder: SharedPath) -> None:
    """Atomically write sharded documents as Parquet, with one ``shard=N`` directory per shard."""
    if not folder.publish_once(
        lambda path: sharded.write.partitionBy("shard").parquet(str(path))
    ):
        raise FileExistsError(str(folder))


def minimax_partition(
    sizes: DataFrame, num_shards: int, ranges_per_pass: int = _RANGES_PER_PASS
) -> list[KeyRange]:
    """Split rows with a ``key`` and a positive ``size`` into at most ``num_shards`` key ranges."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ranges = set()
    to_split = [KeyRange(-(1 << 63), (1 << 63) - 1, 0)]
    while to_split:
        ranges = ranges.difference(to_split).union(
            _split_ranges(sizes, to_split, ranges_per_pass)
        )
        cumulative = _CumulativeRanges(sorted(ranges), num_shards)
        boundaries, to_split = cumulative.fill(cumulative.least_capacity())
    return [cumulative.between(start, stop) for start, stop in pairwise(boundaries)]


class _CumulativeRanges:
    """Sorted key ranges indexed by cumulative size, used to place shard boundaries."""

    def __init__(self, ranges: list[KeyRange], num_shards: int):
        self._runs, self._shards = ranges, num_shards
        self._starts = [0, *accumulate(key_range.size for key_range in ranges)]
        self._end = self._starts[-1]

    def least_capacity(self) -> int:
        return bisect_left(
            range(self._end), self._end, key=lambda size: self.fill(size)[0][-1]
        )

    def fill(self, capacity: int) -> tuple[list[int], list[KeyRange]]:
        """Return greedy shard boundaries and the multi-group ranges assumed to split ideally."""
        boundaries, to_split = [0], set()
        while len(boundaries) <= self._shards and boundaries[-1] < self._end:
            shard_end = min(boundaries[-1] + max(capacity, 1), self._end)
            index = bisect_right(self._starts, shard_end) - 1
            if shard_end > (start := self._starts[index]):
                key_range = self._runs[index]
                if key_range.low < key_range.high:
                    to_split.add(key_range)
                if start <= boundaries[-1]:
                    shard_end = start + key_range.size
                elif key_range.low == key_range.high:
                    shard_end = start
            boundaries.append(shard_end)
        return boundaries, sorted(to_split)

    def between(self, start: int, stop: int) -> KeyRange:
        first = bisect_left(self._starts, start)
        last = bisect_left(self._starts, stop) - 1
        return KeyRange(self._runs[first].low, self._runs[last].high, stop - start)


def _split_ranges(
    sizes: DataFrame, ranges: Sequence[KeyRange], ranges_per_pass: int
) -> list[KeyRange]:
    """Split each key range into equal-width buckets and sum the sizes in each bucket."""
    bits = max((ranges_per_pass // len(ranges)).bit_length() - 1, 1)
    buckets = [
        f"IF(key BETWEEN {key_range.low}L AND {key_range.high}L, array({key_range.low}L, "
        f"shiftright(key, {max((key_range.high - key_range.low).bit_length() - bits, 0)})), NULL)"
        for key_range in ranges
    ]
    bucketed = sizes.withColumn("cell", _lookup_by_range(ranges, buckets)).where(
        "cell IS NOT NULL"
    )
    totals = bucketed.groupBy("cell").agg(F.min("key"), F.max("key"), F.sum("size"))
    return [KeyRange(*row) for row in totals.drop("cell").collect()]


def _lookup_by_range(ranges: Sequence[KeyRange], values: Sequence[str]) -> Column:
    """Build a SQL binary search for the value of the last range starting at or below ``key``."""

    def search(start: int, stop: int) -> str:
        if stop - start == 1:
            return values[start]
        mid = (start + stop) // 2
        return (
            f"IF(key < {ranges[mid].low}L, {search(start, mid)}, {search(mid, stop)})"
        )

    return F.expr(search(0, len(ranges)) if ranges else "CAST(NULL AS INT)")
