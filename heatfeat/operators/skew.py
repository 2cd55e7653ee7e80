"""Hot key detection and skew-aware joins.

A logger that falls back to a default heat number can assign a third of a table to one key. Adaptive
query execution does not split such a key when the other side of the join is an aggregate, or when
the join is followed by an aggregation on the same key, which applies to nearly every join here.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from heatfeat.operators.frames import (
    get_input_bytes,
    input_fits_broadcast,
    choose_join_hint,
    union_all,
)
from heatfeat.settings import HOT_KEY_ROWS, SMALL_INPUT_BYTES
from heatfeat.sources.storage import materialize

# The hot key list is embedded in the query plan, so its length is capped. Any key excluded by the
# cap accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Maximum number of salt buckets per key, which also caps the replication of each lookup row.
MAX_SLICES = 10_000

# Skew handling costs extra passes. It is not worthwhile for a key within one core's share of the
# rows, unless the key exceeds the hot key threshold by more than this factor.
SKEW_TOLERANCE = 16


@dataclass(frozen=True)
class HotKeys:
    """Detect and handle values of ``keys`` whose row count in ``rows`` exceeds a threshold.

    The threshold is ``limit``, which defaults to the number of rows one task should hold. To make
    counting cheaper, ``count_by`` may name a subset of key columns sufficient to identify hot keys.

    Unless supplied through ``known``, counts are computed lazily, in one pass over those columns
    with map-side aggregation. They only affect the execution strategy, never the result. Keys can
    therefore be identified by hash, and the hot keys can be reused for any DataFrame with the same
    key columns: typically a filtered, joined or streaming version of ``rows``. A single integer
    column is identified by value, so that Parquet predicate pushdown can skip non-hot rows.
    """

    rows: DataFrame
    keys: Sequence[str]
    limit: int | None = None
    count_by: Sequence[str] = ()
    known: Mapping[int | None, int] | None = None
    all_hot: bool = False

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def is_hot(self) -> Column:
        """Predicate matching rows with a hot key, or all rows if ``MAX_HOT_KEYS`` is reached."""
        return F.lit(True) if self._covers_all else F.expr(self._is_listed)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into non-hot and hot DataFrames, in that order."""
        return rows.where(~F.coalesce(self.is_hot, F.lit(False))), rows.where(
            self.is_hot
        )

    def apart(self, rows: DataFrame) -> list[tuple[DataFrame, "HotKeys"]]:
        """Split ``rows`` into entirely non-hot or hot subsets, each paired with its ``HotKeys``."""
        if not self or self._covers_all:
            return [(rows, self)]
        non_hot_df, hot_df = self.split(rows)
        return [
            (non_hot_df, replace(self, known={})),
            (hot_df, replace(self, known=self.sizes, all_hot=True)),
        ]

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by key for downstream operations, unless there are hot keys."""
        return rows if self else rows.repartition(*self.keys)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Join skewed ``rows`` to a ``lookup`` that has few rows per key.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; ``where`` is an additional
        join condition. The lookup is broadcast if it is small enough. Otherwise hot keys are
        salted, and only their lookup rows are replicated, once per salt bucket.
        """
        join_keys = list(self.keys)
        # Spark's default join strategy is fast enough for small inputs.
        join_hint = None if self._is_small else choose_join_hint(lookup)
        if join_hint != "broadcast" and self:
            rows, lookup = self._sliced(rows, lookup)
            join_keys.append("_slice")
        aliases = {key: f"_lookup_{key}" for key in join_keys}
        condition = F.expr(
            " AND ".join(f"`{key}` = `{alias}`" for key, alias in aliases.items())
        )
        if where is not None:
            condition &= where
        lookup = lookup.withColumnsRenamed(aliases)
        joined_df = rows.join(
            lookup.hint(join_hint) if join_hint else lookup, condition, how
        )
        return joined_df.drop("_slice", *aliases.values())

    def _sliced(
        self, rows: DataFrame, lookup: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        num_buckets = min(math.ceil(max(self.sizes.values()) / self._limit), MAX_SLICES)
        num_buckets_expr = f"IF({self._is_listed}, {num_buckets}, 1)"
        # Salt by input partition ID: unlike a row hash, it spreads out exact duplicates; unlike a
        # random number, it is stable across task retries.
        return (
            rows.selectExpr(
                "*", f"spark_partition_id() % {num_buckets_expr} AS _slice"
            ),
            lookup.selectExpr(
                "*", f"explode(sequence(0, {num_buckets_expr} - 1)) AS _slice"
            ),
        )

    @cached_property
    def sizes(self) -> Mapping[int | None, int]:
        """Mapping from each hot key's value or hash to its row count."""
        if self.known is not None:
            return self.known
        if self.rows.isStreaming or (self.limit is None and self._is_small):
            return {}
        counts_df = (
            self.rows.groupBy(F.expr(self._number))
            .count()
            .where(f"count > {self._limit}")
        )
        key_counts = dict(counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS))
        return (
            {}
            if key_counts and self._is_tolerable(max(key_counts.values()))
            else key_counts
        )

    @cached_property
    def _is_small(self) -> bool:
        return get_input_bytes(self.rows) <= SMALL_INPUT_BYTES.get(
            self.rows.sparkSession
        )

    def _is_tolerable(self, size: int) -> bool:
        if self.limit is not None or size > SKEW_TOLERANCE * self._limit:
            return False
        return (
            size
            <= self.rows.count()
            / self.rows.sparkSession.sparkContext.defaultParallelism
        )

    @property
    def _limit(self) -> int:
        return self.limit or HOT_KEY_ROWS.get(self.rows.sparkSession)

    @property
    def _covers_all(self) -> bool:
        return self.all_hot or len(self.sizes) == MAX_HOT_KEYS

    @cached_property
    def _number(self) -> str:
        first_key, *other_keys = group_keys = self.count_by or self.keys
        if not other_keys and isinstance(
            self.rows.schema[first_key].dataType, IntegralType
        ):
            return f"`{first_key}`"
        return f"xxhash64({', '.join(f'`{key}`' for key in group_keys)})"

    @property
    def _is_listed(self) -> str:
        key_literals = ", ".join(
            f"{key_id}L" for key_id in self.sizes if key_id is not None
        )
        predicate = f"{self._number} IN ({key_literals})" if key_literals else "false"
        return (
            f"{predicate} OR {self._number} IS NULL"
            if None in self.sizes
            else predicate
        )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :meth:`HotKeys.join` for a one-off join whose hot keys do not need to be reused."""
    return HotKeys(rows, keys).join(rows, lookup, how)


def summary_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate of the same rows, which Spark estimates to be equally large.

    The aggregate is broadcast if its input fits the broadcast threshold. Otherwise it is
    materialized so that :func:`lookup_join` can choose a strategy based on its actual size.
    """
    if input_fits_broadcast(summary):
        return rows.join(F.broadcast(summary), list(keys), how)
    return lookup_join(rows, materialize(summary), keys, how)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_left: HotKeys | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join where either side may have any number of rows per key.

    Keys that are hot on the right are joined with the two sides swapped.
    """
    if hot_left is None:
        hot_left = HotKeys(left, keys)
    hot_right = HotKeys(right, keys)
    if not hot_right:
        return hot_left.join(left, right, how)
    (left_rest, left_skew), (right_rest, right_skew) = hot_right.split(
        left
    ), hot_right.split(right)
    results = [
        hot_left.join(left_rest, right_rest, how),
        hot_right.join(right_skew, left_skew),
    ]
    if how == "left":
        results.append(
            hot_left.join(left_skew, right_skew.select(*keys).distinct(), "left_anti")
        )
    return union_all(results)
