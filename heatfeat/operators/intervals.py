"""Interval joins: match timestamped rows to the intervals that contain them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatfeat.functions.durations import ONE_MICROSECOND, to_microseconds
from heatfeat.functions.statistics import WEIGHT
from heatfeat.operators.frames import union_all
from heatfeat.operators.running import with_running_aggregates
from heatfeat.operators.skew import HotKeys, lookup_join
from heatfeat.settings import DENSE_INTERVAL_THRESHOLD, HOT_KEY_ROWS
from heatfeat.sources.storage import materialize

# Time bin widths grow by a factor of 16, so a dozen widths cover any interval length.
_BITS_PER_WIDTH = 4

# A single bin of this width covers all timestamps.
_ALL_TIME_BITS = 63


@dataclass(frozen=True)
class Intervals:
    """Closed time intervals ``[since, until]`` per key, with optional extra columns.

    ``at_most`` is an optional upper bound on the intervals per key, which avoids counting them.
    """

    rows: DataFrame
    keys: Sequence[str]
    at_most: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        start: str,
        end: str,
        keep: Sequence[str] = (),
    ) -> "Intervals":
        """Build intervals from two SQL expressions, dropping rows with null or reversed bounds."""
        bounds_df = df.selectExpr(*keys, f"{start} AS since", f"{end} AS until", *keep)
        return cls(bounds_df.where("since <= until"), keys)

    @cached_property
    def most_per_key(self) -> int:
        """Upper bound on the number of intervals per key."""
        if self.at_most is not None:
            return self.at_most
        largest = self.rows.groupBy(*self.keys).count().orderBy(F.desc("count")).first()
        return largest["count"] if largest else 0

    @cached_property
    def crowded(self) -> HotKeys:
        """Dense keys: those with too many intervals to compare against every point."""
        limit = DENSE_INTERVAL_THRESHOLD.get(self.rows.sparkSession)
        known_sizes = {} if self.most_per_key <= limit else None
        return HotKeys(
            self.rows, self.keys, limit, count_by=self.keys[:1], known=known_sizes
        )

    def where(self, condition: Column) -> "Intervals":
        """Filter the intervals by a condition."""
        return replace(self, rows=self.rows.where(condition))

    def count_overlaps(self) -> DataFrame:
        """Count the ``intervals`` and the unordered overlapping ``pairs`` for each key.

        Counting the intervals already open at each start avoids a self-join.
        """
        events_df = _to_boundary_events(self.rows, self.keys, "step")
        hot = _find_hot_boundary_keys(events_df, self.keys, 2 * self.most_per_key)
        return (
            with_running_aggregates(
                events_df, self.keys, ["at", "step"], sums=["step"], hot=hot
            )
            .where("step = 1")
            .groupBy(*self.keys)
            .agg(F.count("*").alias("intervals"), F.sum("step_before").alias("pairs"))
        )

    def match(
        self,
        points_df: DataFrame,
        time_col: str,
        how: str = "inner",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join each point to every interval with the same key that contains its ``time_col``.

        With ``how="left"``, an unmatched point appears once, with nulls. Pass ``hot`` if the hot
        keys of the points are already known.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"an interval join is 'inner' or 'left', not {how!r}")
        if hot is None:
            hot = HotKeys(points_df, self.keys)
        if not self.crowded:
            return hot.join(points_df, self.rows, how, _contains(time_col)).drop(
                "since", "until"
            )
        if points_df.isStreaming and how == "inner":
            # A stream read in two branches counts as two sources, which breaks checkpoint recovery.
            return self._match_by_cell(points_df, self.rows, time_col, hot).drop(
                "since", "until"
            )

        sparse_points_df, dense_points_df = self.crowded.split(points_df)
        sparse_intervals_df, dense_intervals_df = self.crowded.split(self.rows)
        # These points are read several times and are typically a small part of a large log.
        dense_points_df = materialize(dense_points_df)
        matched_df = self._match_by_cell(dense_points_df, dense_intervals_df, time_col)
        parts = [
            hot.join(sparse_points_df, sparse_intervals_df, how, _contains(time_col)),
            matched_df,
        ]
        if how == "left":
            join_keys = [*self.keys, time_col]
            matched_keys_df = matched_df.select(*join_keys).distinct()
            parts.append(
                lookup_join(dense_points_df, matched_keys_df, join_keys, "left_anti")
            )
        return union_all(parts).drop("since", "until")

    def _match_by_cell(
        self,
        points_df: DataFrame,
        intervals_df: DataFrame,
        time_col: str,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join on time bins, so points of dense keys are compared only with nearby intervals.

        Each interval uses the smallest bin width that is at least its length, so it spans at most
        two bins regardless of duration. Each point probes one bin for each width in use. Sparse
        keys use a single bin.
        """
        is_dense = self.crowded.is_hot
        length = to_microseconds("until") - to_microseconds("since") + 1
        width = (F.ceil(F.log2(length) / _BITS_PER_WIDTH) * _BITS_PER_WIDTH).cast("int")
        used_widths = [
            bits
            for (bits,) in intervals_df.where(is_dense)
            .select(width)
            .distinct()
            .collect()
        ]
        probe_widths = F.when(is_dense, F.lit(used_widths)).otherwise(
            F.lit([_ALL_TIME_BITS])
        )

        def to_bin_index(timestamp_col: str, bits_col: str) -> Column:
            return F.call_function(
                "shiftright", to_microseconds(timestamp_col), F.col(bits_col)
            )

        bins = F.sequence(
            to_bin_index("since", "_filed_width"), to_bin_index("until", "_filed_width")
        )
        binned_df = intervals_df.withColumn(
            "_filed_width", F.when(is_dense, width).otherwise(_ALL_TIME_BITS)
        ).withColumn("_filed_cell", F.explode(bins))
        probe_df = points_df.withColumn("_width", F.explode(probe_widths))
        probe_df = probe_df.withColumn("_cell", to_bin_index(time_col, "_width"))
        if hot is None:
            binned_df = binned_df.selectExpr(
                "*", "_filed_width AS _width", "_filed_cell AS _cell"
            )
            hot = HotKeys(probe_df, [*self.keys, "_width", "_cell"])
        join_condition = F.expr(
            "_width = _filed_width AND _cell = _filed_cell"
        ) & _contains(time_col)
        matched_df = hot.join(probe_df, binned_df, where=join_condition)
        return matched_df.drop("_width", "_cell", "_filed_width", "_filed_cell")


def flatten(*layers: Intervals, by: Sequence[str] = ()) -> Intervals:
    """Split overlapping intervals into disjoint segments whose ``weight`` is the overlap count.

    A point then matches at most once, however many intervals contain it. With several layers, the
    weight is the product of the overlap counts of all layers. With ``by``, intervals that differ
    in those columns are flattened separately.
    """
    keys = layers[0].keys
    group_cols = [*keys, *by]
    step_cols = [f"step_{i}" for i in range(len(layers))]
    events_df = union_all(
        _to_boundary_events(layer.rows, group_cols, col)
        for layer, col in zip(layers, step_cols)
    )
    max_events = 2 * sum(layer.most_per_key for layer in layers)
    hot = _find_hot_boundary_keys(events_df, group_cols, max_events)
    segments_df = with_running_aggregates(
        events_df, group_cols, ["at"], sums=step_cols, maxima=["at"], hot=hot
    ).selectExpr(
        *group_cols,
        "at_peak AS since",
        f"at - {ONE_MICROSECOND} AS until",
        " * ".join(f"{col}_before" for col in step_cols) + f" AS {WEIGHT}",
    )
    segments_df = segments_df.where(f"since <= until AND {WEIGHT} > 0")
    if max_events > DENSE_INTERVAL_THRESHOLD.get(events_df.sparkSession):
        # An interval join on dense keys reads the segments several times.
        segments_df = materialize(segments_df)
    return Intervals(segments_df, keys, max_events)


@dataclass(frozen=True)
class Tally:
    """Counts a point once per combination of containing intervals, taking one from each layer.

    The strategy is chosen per key. With few combinations, the points are simply ``repeated``. With
    many, the layers are flattened and the points are ``weighted`` by the count. Aggregate the
    result with :class:`~heatfeat.functions.statistics.Statistics`, which accepts either form.
    """

    repeated: Intervals
    weighted: Intervals | None = None

    @classmethod
    def of(cls, *layers: Intervals, by: Sequence[str] = ()) -> "Tally":
        """Build a tally from the layers, counting each group of the ``by`` columns separately."""
        keys = layers[0].keys
        limit = DENSE_INTERVAL_THRESHOLD.get(layers[0].rows.sparkSession)
        dense_keys_df = (
            _count_combinations_per_key(layers)
            .where(F.col("ways") > limit)
            .select(*keys)
        )
        if dense_keys_df.isEmpty():
            return cls(_intersect_layers(layers, by, limit))
        dense_keys_df = materialize(dense_keys_df)
        sparse_layers, dense_layers = (
            [
                Intervals(lookup_join(layer.rows, dense_keys_df, keys, how), keys)
                for layer in layers
            ]
            for how in ("left_anti", "left_semi")
        )
        return cls(
            _intersect_layers(sparse_layers, by, limit), flatten(*dense_layers, by=by)
        )

    def count(
        self,
        points_df: DataFrame,
        time_col: str,
        how: str = "inner",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Return the points with their ``weight``; ``how="left"`` also keeps zero-weight points.

        The column is omitted when all weights are known to be 1, except for streams: their state
        schema must stay the same regardless of the intervals added between runs.
        """
        if self.weighted is None and how == "inner" and not points_df.isStreaming:
            return self.repeated.match(points_df, time_col, hot=hot)
        return self._all.match(points_df, time_col, how, hot).fillna(0, [WEIGHT])

    @cached_property
    def _all(self) -> Intervals:
        unit_weight_df = self.repeated.rows.withColumn(WEIGHT, F.lit(1).cast("bigint"))
        if self.weighted is None:
            return replace(self.repeated, rows=unit_weight_df)
        max_per_key = max(self.repeated.most_per_key, self.weighted.most_per_key)
        return Intervals(
            unit_weight_df.unionByName(self.weighted.rows),
            self.repeated.keys,
            max_per_key,
        )


def _count_combinations_per_key(layers: Sequence[Intervals]) -> DataFrame:
    """Multiply each key's interval counts across layers, skipping layers where it has none."""
    keys = layers[0].keys
    layer_ids = range(len(layers))
    tagged_df = union_all(
        layers[i].rows.selectExpr(*keys, f"{i} AS layer") for i in layer_ids
    )
    product = " * ".join(f"greatest(count_if(layer = {i}), 1D)" for i in layer_ids)
    return tagged_df.groupBy(*keys).agg(F.expr(product).alias("ways"))


def _intersect_layers(
    layers: Sequence[Intervals], by: Sequence[str], max_per_key: int
) -> Intervals:
    """Return the non-empty intersections of all combinations of one interval per layer."""
    keys = layers[0].keys
    group_cols = [*keys, *by]

    def intersect(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        pairs_df = left_df.join(
            right_df.selectExpr(*group_cols, "since AS start", "until AS end"),
            group_cols,
        )
        overlap_exprs = [
            "greatest(since, start) AS since",
            "least(until, end) AS until",
        ]
        # Spark overestimates the size of a join and would never broadcast it unless materialized.
        return materialize(
            pairs_df.selectExpr(*group_cols, *overlap_exprs).where("since <= until")
        )

    layer_dfs = (layer.rows.select(*group_cols, "since", "until") for layer in layers)
    return Intervals(reduce(intersect, layer_dfs), keys, max_per_key)


def _contains(time_col: str) -> Column:
    return F.expr(f"since <= {time_col} AND {time_col} <= until")


def _to_boundary_events(
    intervals_df: DataFrame, group_cols: Sequence[str], step_col: str
) -> DataFrame:
    """Emit two events per interval: +1 at its start and -1 one microsecond after its end."""
    return intervals_df.selectExpr(
        *group_cols,
        f"stack(2, since, 1, until + {ONE_MICROSECOND}, -1) AS (at, {step_col})",
    )


def _find_hot_boundary_keys(
    events_df: DataFrame, group_cols: Sequence[str], max_events: int
) -> HotKeys:
    fits_one_task = max_events <= HOT_KEY_ROWS.get(events_df.sparkSession)
    return HotKeys(events_df, group_cols, known={} if fits_one_task else None)
