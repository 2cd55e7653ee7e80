"""Sketch-based checks for sensor drift, stuck sensors and readings logged under the wrong heat.

Each check makes one pass and shuffles only fixed-size sketches, regardless of input size.
Aggregations with few groups merge in two stages, so no task receives a sketch from every task.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.operators.frames import union_all
from heatfeat.schemas import ENTITY_SCHEMAS, NUMBER
from heatfeat.shop import Shop

SENSOR_CHANNELS = [
    field.name for field in ENTITY_SCHEMAS["gas"] if field.dataType == NUMBER
]
SENSOR_LOGS = ("gas", "produv")

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a normalized rank error below 0.02% at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384

# 2**13 HyperLogLog registers give distinct counts a standard error of 1.2%.
DISTINCT_SKETCH_BITS = 13

# Tracking this many heats bounds the count error at 0.1% of the table's rows, so a heat with 1% of
# the rows is always reported and one with less than 0.5% never is.
MAX_TRACKED_HEATS = 4_000
HEAVY_HITTER_FRACTION = 0.0075


def estimate_gas_quantiles(shop: Shop) -> DataFrame:
    """Estimate quantiles over all gas samples for each dataset and channel."""
    fractions_sql = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in PERCENTILES)})"
    )
    sketch_aggs = [
        F.kll_sketch_agg_double(channel, QUANTILE_SKETCH_SIZE).alias(channel)
        for channel in SENSOR_CHANNELS
    ]
    estimates = F.expr(f"kll_sketch_get_quantile_double(sketch, {fractions_sql})")
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), estimates)
    )
    return (
        with_merge_group(shop["gas"])
        .groupBy("dataset", "merge_group")
        .agg(F.count("*").alias("samples"), *sketch_aggs)
        .unpivot(["dataset", "samples"], SENSOR_CHANNELS, "channel", "sketch")
        .groupBy("dataset", "channel")
        .agg(
            F.sum("samples").alias("samples"),
            F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("*", exploded_estimates.alias("pct", "estimate"))
        .select("dataset", "channel", "pct", "samples", "estimate")
    )


def estimate_distinct_readings(shop: Shop) -> DataFrame:
    """Estimate the number of distinct values per day and channel. A stuck sensor has only one."""
    # HLL sketches do not support doubles, so hash them first. Adding 0 normalizes -0.0 to 0.0.
    distinct_count_aggs = [
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({channel} + 0), {DISTINCT_SKETCH_BITS}))"
        ).alias(channel)
        for channel in SENSOR_CHANNELS
    ]
    return (
        shop["gas"]
        .where("gas_time IS NOT NULL")
        .groupBy(F.to_date("gas_time").alias("shop_day"))
        .agg(F.count("*").alias("samples"), *distinct_count_aggs)
        .unpivot(["shop_day", "samples"], SENSOR_CHANNELS, "channel", "distinct_values")
        .select("shop_day", "channel", "samples", "distinct_values")
    )


def find_heavy_hitter_heats(shop: Shop) -> DataFrame:
    """Find heavy hitters in each sensor log, which suggest a logger stuck on one heat number."""
    return union_all(_find_heavy_hitters_in_log(shop, log) for log in SENSOR_LOGS)


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add a ``merge_group`` column that buckets n input partitions into about sqrt(n) groups."""
    num_groups = math.isqrt(df.rdd.getNumPartitions()) + 1
    return df.withColumn("merge_group", F.spark_partition_id() % num_groups)


def _find_heavy_hitters_in_log(shop: Shop, log: str) -> DataFrame:
    sketch_agg = F.expr(f"approx_top_k_accumulate(nplv, {MAX_TRACKED_HEATS})")
    merge_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_HEATS})"
    return (
        with_merge_group(shop[log])
        .groupBy("dataset", "merge_group")
        .agg(F.count("*").alias("rows"), sketch_agg.alias("sketch"))
        .groupBy("dataset")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(
                f"approx_top_k_estimate({merge_sql}, {round(2 / HEAVY_HITTER_FRACTION)}) AS heats"
            ),
        )
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr("collect_list(struct(dataset, heats)) tops"),
        )
        .selectExpr("total_rows", "inline(tops)")
        .selectExpr("dataset", "inline(heats) AS (nplv, estimated_rows)", "total_rows")
        .where(F.col("estimated_rows") >= F.col("total_rows") * HEAVY_HITTER_FRACTION)
        .select(F.lit(log).alias("table_name"), "*")
    )
