"""Running sums and maxima within groups of any size.

A window function processes each group in one task, which works for regular groups. Hot groups are
range-partitioned instead: each partition runs its own window, and the aggregates of the preceding
partitions are merged in afterwards. Row numbers, percentiles, as-of joins and interval sweeps all
build on this.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatfeat.operators.skew import HotKeys
from heatfeat.sources.storage import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running aggregates within each group, sorted ascending by ``order_by``.

    For each column ``x`` of ``sums``, adds ``x_before``, its sum over the preceding rows (0 for the
    first), and ``x_total``, its sum over the group. For each column ``x`` of ``maxima``, adds
    ``x_peak``, its maximum over the preceding rows (null for the first).

    Pass ``hot`` if the hot values of ``keys``, or of a subset of them, are already known.
    """
    if hot is None:
        hot = HotKeys(df, keys)
    window_cols = _build_window_columns(keys, order_by, sums, maxima)
    if not hot:
        return df.withColumns(window_cols)
    regular_df, hot_df = hot.split(df)
    return regular_df.withColumns(window_cols).unionByName(
        with_range_partitioned_aggregates(
            hot_df, keys, order_by, sums=sums, maxima=maxima
        )
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based ``row_no``, ascending by ``order_by``, and the group's ``row_count``."""
    counted_df = with_running_aggregates(
        df.withColumn("_one", F.lit(1)), keys, order_by, sums=["_one"], hot=hot
    )
    return counted_df.select(
        *df.columns,
        (F.col("_one_before") + 1).alias("row_no"),
        F.col("_one_total").alias("row_count"),
    )


def with_range_partitioned_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but skip skew detection and treat all groups as hot."""
    # Range bounds are randomly sampled, so materialize the partitions before reading them twice.
    # The input partition ID breaks ties, which lets a run of equal rows span several ranges.
    partitioned_df = materialize(
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_range")
        .withColumn("_range", F.spark_partition_id())
    )
    group_cols = ["_range", *keys]
    sum_exprs = [F.sum(x).alias(f"_sum_{x}") for x in sums]
    max_exprs = [F.max(x).alias(f"_max_{x}") for x in maxima]
    cross_range_cols = _build_window_columns(
        keys, ["_range"], [f"_sum_{x}" for x in sums], [f"_max_{x}" for x in maxima]
    )
    range_aggs_df = (
        partitioned_df.groupBy(*group_cols)
        .agg(*sum_exprs, *max_exprs)
        .withColumns(cross_range_cols)
        .select(F.struct(*group_cols).alias("_piece"), *cross_range_cols)
    )
    # Duplicate rows compress so well that, without the hint, Spark might broadcast the large side.
    return (
        partitioned_df.withColumn("_piece", F.struct(*group_cols))
        .join(range_aggs_df.hint("shuffle_hash"), "_piece")
        .withColumns(_build_window_columns(["_piece"], order_by, sums, maxima))
        .withColumns(
            {
                **{
                    f"{x}_before": F.col(f"{x}_before") + F.col(f"_sum_{x}_before")
                    for x in sums
                },
                **{f"{x}_total": F.col(f"_sum_{x}_total") for x in sums},
                **{
                    f"{x}_peak": F.greatest(f"{x}_peak", f"_max_{x}_peak")
                    for x in maxima
                },
            }
        )
        .drop("_range", "_piece", *cross_range_cols)
    )


def _build_window_columns(
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{
            f"{name}_before": F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in sums
        },
        **{f"{name}_total": F.sum(name).over(full_window) for name in sums},
        **{f"{name}_peak": F.max(name).over(preceding_window) for name in maxima},
    }
