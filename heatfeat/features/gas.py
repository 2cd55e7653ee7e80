"""Aggregations over the off-gas time series, the shop's largest table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.functions.statistics import Statistics
from heatfeat.schemas import HEAT_COLUMNS, HEAT_KEY
from heatfeat.shop import Shop, isolate_hot_heats

# Channels that measure the gas itself: flow, temperature and six concentrations.
GAS_CHANNELS = ("v", "t", "ar", "co", "co2", "h2", "o2", "n2")

# Lead times for early predictions, in minutes before the heat's end.
LEAD_MINUTES = (0, 5, 10, 15, 20)


def gas_features(shop: Shop) -> DataFrame:
    """Compute the per-heat min, max, mean and standard deviation (``srd``) of each gas channel.

    A sample counts once per heat record that ends after it.
    """
    samples = shop.counted_within("gas", shop.cutoffs)
    stats = Statistics.of(samples)
    agg_funcs = {"min": F.min, "max": F.max, "avg": stats.mean, "srd": stats.std}
    agg_exprs = [
        agg_func(channel).alias(f"{prefix}_{channel}")
        for channel in GAS_CHANNELS
        for prefix, agg_func in agg_funcs.items()
    ]
    return samples.groupBy(*HEAT_COLUMNS).agg(*agg_exprs)


def gas_features_before_end(
    shop: Shop, lead_minutes: tuple[int, ...] = LEAD_MINUTES
) -> DataFrame:
    """Compute point-in-time gas features per heat at each lead time before the heat's end.

    Each sample is pre-aggregated once, under the longest lead time at which it is available. Only
    the partial aggregates, not the samples, are then replicated for the shorter lead times.
    """
    longest_lead = F.coalesce(
        *[
            F.expr(f"IF(heat_end - gas_time > INTERVAL {lead} MINUTES, {lead}, NULL)")
            for lead in sorted(lead_minutes, reverse=True)
        ]
    )
    partial_aggs = (
        shop.before_end("gas")
        .groupBy(*HEAT_KEY, longest_lead.alias("longest_lead"))
        .agg(
            F.count("*").alias("samples"),
            F.sum("t").alias("sum_t"),
            F.max("co").alias("max_co"),
            F.max(F.struct("gas_time", "t", "co")).alias("latest"),
        )
    )
    latest = F.max("latest")
    return (
        partial_aggs.withColumn(
            "lead_minutes", F.explode(F.lit(sorted(set(lead_minutes))))
        )
        .where("lead_minutes <= longest_lead")
        .groupBy(*HEAT_COLUMNS, "lead_minutes")
        .agg(
            F.sum("samples").alias("samples"),
            (F.sum("sum_t") / F.sum("samples")).alias("avg_t"),
            F.max("max_co").alias("max_co"),
            latest["gas_time"].alias("last_time"),
            latest["t"].alias("last_t"),
            latest["co"].alias("last_co"),
        )
    )


def gas_operation_join(shop: Shop) -> DataFrame:
    """Left join each gas sample to the operations running in its heat at the sample time."""
    projected_shop = shop.replacing(
        "gas", shop["gas"].select(*HEAT_COLUMNS, "gas_time", "t", "co")
    )
    return projected_shop.within("gas", shop.operations, "left")


@isolate_hot_heats("gas")
def gas_by_operation(shop: Shop) -> DataFrame:
    """Aggregate gas samples per heat and running operation name, up to the heat's end.

    If operations with the same name overlap, a sample counts once for each of them.
    """
    filtered_shop = shop.replacing("gas", shop.before_end("gas"))
    samples = filtered_shop.counted_within("gas", shop.operations, by=("nop",))
    stats = Statistics.of(samples)
    return samples.groupBy(*HEAT_COLUMNS, "nop").agg(
        stats.count().alias("samples"),
        stats.mean("t").alias("avg_t"),
        stats.std("t").alias("std_t"),
        *[
            stats.mean(channel).alias(f"avg_{channel}")
            for channel in ("co", "co2", "o2")
        ],
    )
