"""Detect heats with log anomalies that would mislead a model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.functions.durations import exact_seconds, whole_seconds
from heatfeat.functions.statistics import WEIGHT
from heatfeat.operators.intervals import flatten
from heatfeat.operators.percentiles import percentile, rank_values
from heatfeat.operators.running import with_running_aggregates
from heatfeat.schemas import HEAT_COLUMNS, HEAT_KEY
from heatfeat.shop import Shop, isolate_hot_heats
from heatfeat.sources.storage import materialize

# A heat is an outlier if its duration or gas sample count exceeds the median by this factor.
OUTLIER_FACTOR = 3

# Gas is sampled about every 30 seconds; a gap of more than three sampling periods is an outage.
OUTAGE_SECONDS = 90


def find_overlapping_blows(shop: Shop) -> DataFrame:
    """Find heats with overlapping blows, and the number of gas samples counted more than once."""
    overlaps_df = shop.blows.count_overlaps().where("pairs > 0")
    overcounted_df = shop.within("gas", flatten(shop.blows).where(F.col(WEIGHT) > 1))
    return overlaps_df.join(
        overcounted_df.groupBy(*HEAT_COLUMNS).count(), list(HEAT_COLUMNS), "left"
    ).selectExpr(
        *HEAT_COLUMNS,
        "intervals AS blows",
        "pairs AS overlapping_pairs",
        "coalesce(count, 0) AS doubled_samples",
    )


def find_gas_outages(shop: Shop) -> DataFrame:
    """Find heats with outages in their gas time series, and the share of each heat affected.

    Gas features average over the available samples, so a gap during the blow biases them all. Gaps
    before the first and after the last sample count too. If a heat has no start before its end, the
    series begins at its first sample; with no samples either, it is one outage of unknown duration.
    """
    spans = {
        "opening": ("heat_start", "first_time"),
        "closing": ("nvl(last_time, heat_start)", "heat_end"),
        "whole": ("nvl(heat_start, first_time)", "heat_end"),
    }
    return (
        _get_heat_intervals(shop)
        .join(_summarize_sample_gaps(shop), list(HEAT_COLUMNS), "left")
        .withColumns(
            {name: exact_seconds(*span).cast("double") for name, span in spans.items()}
        )
        .selectExpr(
            "*",
            f"filter(array(opening, closing), it -> it > {OUTAGE_SECONDS}) AS edges",
        )
        .selectExpr(
            *HEAT_COLUMNS,
            "IF(whole IS NULL, 1, nvl(gaps, 0) + size(edges)) AS outages",
            "greatest(longest_gap, array_max(edges)) AS longest_sec",
            "nvl2(whole, aggregate(edges, nvl(gap_sec, 0), (a, b) -> a + b), NULL) AS silent_sec",
            "nvl(silent_sec / whole, 1) AS silent_share",
        )
        .where("outages > 0")
    )


def _get_heat_intervals(shop: Shop) -> DataFrame:
    """Return each completed heat's latest end and earliest start (null unless before the end)."""
    return (
        shop["plavki"]
        .groupBy(*HEAT_COLUMNS)
        .agg(
            F.min("plavka_vr_nach").alias("heat_start"),
            F.max("plavka_vr_kon").alias("heat_end"),
        )
        .where("heat_end IS NOT NULL")
        .withColumn("heat_start", F.expr("IF(heat_start < heat_end, heat_start, NULL)"))
    )


@isolate_hot_heats("gas")
def _summarize_sample_gaps(shop: Shop) -> DataFrame:
    samples_df = (
        shop.join("gas", _get_heat_intervals(shop))
        .where("nvl(heat_start, gas_time) <= gas_time AND gas_time < heat_end")
        .select(*HEAT_COLUMNS, "gas_time")
    )
    hot = shop.hot_heats("gas")
    lagged_df = with_running_aggregates(
        samples_df, HEAT_KEY, ["gas_time"], maxima=["gas_time"], hot=hot
    )
    gap_seconds = exact_seconds("gas_time_peak", "gas_time").cast("double")
    outage_duration = F.when(gap_seconds > OUTAGE_SECONDS, gap_seconds)
    return lagged_df.groupBy(*HEAT_COLUMNS).agg(
        F.min("gas_time").alias("first_time"),
        F.max("gas_time").alias("last_time"),
        F.count(outage_duration).alias("gaps"),
        F.max(outage_duration).alias("longest_gap"),
        F.sum(outage_duration).alias("gap_sec"),
    )


def find_outlier_heats(shop: Shop, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find candidates for exclusion: non-positive or extreme duration, or too many gas samples."""
    durations_df = (
        shop["plavki"]
        .groupBy(*HEAT_COLUMNS)
        .agg(
            F.min("plavka_vr_nach").alias("started"),
            F.max("plavka_vr_kon").alias("ended"),
        )
        .select(*HEAT_COLUMNS, whole_seconds("started", "ended").alias("length_sec"))
    )
    gas_counts_df = (
        shop["gas"].groupBy(*HEAT_COLUMNS).agg(F.count("*").alias("gas_rows"))
    )
    heats_df = materialize(
        durations_df.join(gas_counts_df, list(HEAT_COLUMNS), "left").fillna(
            0, ["gas_rows"]
        )
    )
    medians = _compute_medians(heats_df, ["length_sec", "gas_rows"])
    too_long, too_many_samples = (
        F.col(name) > F.lit(median) * factor for name, median in medians.items()
    )
    return heats_df.withColumns(
        {
            "odd_length": F.coalesce(
                (F.col("length_sec") <= 0) | too_long, F.lit(False)
            ),
            "odd_volume": too_many_samples,
        }
    ).where("odd_length OR odd_volume")


def _compute_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    frequencies_df = (
        df.unpivot([], columns, "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias(WEIGHT))
    )
    ranked_df = rank_values(frequencies_df, ["measure"], "value")
    medians_df = ranked_df.groupBy("measure").agg(percentile("value", 0.5))
    return dict.fromkeys(columns) | dict(medians_df.collect())
