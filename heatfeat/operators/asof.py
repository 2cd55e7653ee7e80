"""As-of join of two time series: match each point to the latest reading at or before it."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatfeat.functions.durations import to_microseconds
from heatfeat.operators.frames import union_all

# A time bucket spans at least 2**_PERIOD_BITS times the tolerance, so few readings are replicated.
_PERIOD_BITS = 6


def asof_join(
    points_df: DataFrame,
    readings_df: DataFrame,
    join_keys: Sequence[str],
    *,
    point_time: str,
    reading_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each point to the latest reading with the same key that is at most ``tolerance`` old.

    Timestamp ties are broken by taking the largest reading, compared column by column. Points with
    no matching reading or a null timestamp get nulls.

    The two series are unioned into one timeline instead of being joined, which takes one scan of
    each and one shuffle. The timeline is partitioned into time buckets to spread skewed keys across
    tasks; a reading that is still valid at the end of a bucket is replicated into the next.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    bucket_bits = tolerance_us.bit_length() + _PERIOD_BITS
    first_bucket, last_bucket = (
        F.shiftright(to_microseconds(reading_time) + offset_us, bucket_bits)
        for offset_us in (0, tolerance_us)
    )
    # Points with a null timestamp never match, so bucket them by input partition to avoid skew.
    point_bucket = F.coalesce(
        F.shiftright(to_microseconds("_at"), bucket_bits), -1 - F.spark_partition_id()
    )
    value_columns = [
        name for name in readings_df.columns if name not in (*join_keys, reading_time)
    ]
    timeline_df = union_all(
        [
            points_df.withColumnRenamed(point_time, "_at").withColumns(
                {"_is_point": F.lit(True), "_period": point_bucket}
            ),
            readings_df.where(F.col(reading_time).isNotNull()).select(
                *join_keys,
                F.col(reading_time).alias("_at"),
                F.lit(False).alias("_is_point"),
                F.explode(F.sequence(first_bucket, last_bucket)).alias("_period"),
                F.struct(reading_time, *value_columns).alias("_reading"),
            ),
        ]
    )
    window = Window.partitionBy(*join_keys, "_period").orderBy("_at", "_is_point")
    latest_reading = F.max("_reading").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_within_tolerance = F.col("_reading")[reading_time] >= F.col("_at") - F.lit(
        tolerance
    )
    return (
        timeline_df.withColumn("_reading", latest_reading)
        .where("_is_point")
        .withColumn("_reading", F.when(is_within_tolerance, F.col("_reading")))
        .withColumnRenamed("_at", point_time)
        .select(*points_df.columns, "_reading.*")
    )
