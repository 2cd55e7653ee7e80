"""Off-gas features for the oxygen blow, when the carbon burns off."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.features.gas import GAS_CHANNELS
from heatfeat.functions.statistics import WEIGHT, Statistics
from heatfeat.operators.frames import union_all
from heatfeat.operators.percentiles import percentile, rank_values
from heatfeat.operators.pruning import build_range_filter
from heatfeat.schemas import HEAT_COLUMNS, HEAT_KEY
from heatfeat.shop import BLOW, Shop, isolate_hot_heats

PROFILE_SLICES = 10

# Limits the rank error of approximate percentiles to 0.1% of the sample count.
SKETCH_ACCURACY = 1_000


@isolate_hot_heats("gas")
def blow_samples(shop: Shop) -> DataFrame:
    """Return gas samples taken during a blow and before the heat's end, replicated or weighted.

    A sample counts once for each pair of a blow that contains it and a record that ends after it.
    """
    return shop.counted_within("gas", shop.blows, shop.cutoffs)


@isolate_hot_heats("gas")
def blow_temperatures(shop: Shop) -> DataFrame:
    """Compute temperature mean, stddev, min and exact percentiles per heat with blow samples."""
    return _temperature_statistics(shop, blow_samples(shop))


@isolate_hot_heats("gas")
def blow_temperature_features(shop: Shop) -> DataFrame:
    """Compute :func:`blow_temperatures` for every heat with gas samples before its end.

    The statistics are null if none of the samples falls within a blow.
    """
    filtered_shop = shop.replacing(
        "gas", shop.before_end("gas").select(*HEAT_COLUMNS, "gas_time", "t")
    )
    samples = filtered_shop.counted_within("gas", shop.blows, shop.cutoffs, how="left")
    return _temperature_statistics(
        shop, samples.withColumn("t", F.expr(f"IF({WEIGHT} > 0, t, NULL)"))
    )


def _temperature_statistics(shop: Shop, samples: DataFrame) -> DataFrame:
    return _summarise_samples(shop, samples, "t").selectExpr(
        *HEAT_COLUMNS,
        "avg_value AS avg_t_produvka",
        "std_value AS std_t_produvka",
        "min_value AS min_t_produvka",
        "p10 AS percentile_10_produvka",
        "p90 AS percentile_90_produvka",
    )


@isolate_hot_heats("gas")
def blow_gas_composition(shop: Shop) -> DataFrame:
    """Compute the :func:`blow_temperatures` statistics with one row per heat and gas channel."""
    exploded_channels = F.posexplode(F.array(*GAS_CHANNELS)).alias("channel", "value")
    unpivoted = (
        shop.hot_heats("gas").gather(blow_samples(shop)).select("*", exploded_channels)
    )
    summary = _summarise_samples(shop, unpivoted, "value", by=["channel"])
    return summary.withColumn("channel", F.lit(list(GAS_CHANNELS))[F.col("channel")])


def _summarise_samples(
    shop: Shop, samples: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    ranked = rank_values(samples, [*HEAT_KEY, *by], value_col, shop.hot_heats("gas"))
    stats = Statistics.of(ranked)
    return ranked.groupBy(*HEAT_COLUMNS, *by).agg(
        stats.count().alias("samples"),
        stats.mean(value_col).alias("avg_value"),
        stats.std(value_col).alias("std_value"),
        F.min(value_col).alias("min_value"),
        percentile(value_col, 0.1).alias("p10"),
        percentile(value_col, 0.9).alias("p90"),
    )


def approx_blow_percentiles(shop: Shop) -> DataFrame:
    """Estimate the 10th and 90th percentiles of blow temperature per heat with a mergeable sketch.

    The sketch does not support weights. Heats whose sample weights are too large for row
    replication fall back to exact percentiles, without affecting other heats.
    """
    intervals = shop.tally(shop.blows, shop.cutoffs)
    estimates = F.percentile_approx("t", [0.1, 0.9], SKETCH_ACCURACY)
    approx_stats = (
        shop.within("gas", intervals.repeated)
        .groupBy(*HEAT_COLUMNS)
        .agg(
            F.count("*").alias("samples"),
            estimates[0].alias("p10"),
            estimates[1].alias("p90"),
        )
    )
    if intervals.weighted is None:
        return approx_stats
    pruned_gas = shop["gas"].where(build_range_filter(intervals.weighted.rows, "nplv"))
    exact_stats = _summarise_samples(
        shop, shop.replacing("gas", pruned_gas).within("gas", intervals.weighted), "t"
    )
    return approx_stats.union(exact_stats.select(approx_stats.columns))


def blow_gas_profile(shop: Shop, num_slices: int = PROFILE_SLICES) -> DataFrame:
    """Compute mean temperature, CO and CO2 over equal time slices of each heat's main blow.

    The main blow is the longest one, with ties broken by earliest start time.
    """
    blows = shop["chronom"].where((F.col("nop") == BLOW) & F.expr("vr_nach < vr_kon"))
    blows_and_ends = [
        blows.selectExpr(
            *HEAT_COLUMNS, "struct(vr_nach - vr_kon, vr_nach, vr_kon) AS blow"
        ),
        shop["plavki"].select(*HEAT_COLUMNS, "plavka_vr_kon"),
    ]
    main_blows = (
        union_all(blows_and_ends)
        .groupBy(*HEAT_KEY)
        .agg(F.min("blow").alias("main"), F.max("plavka_vr_kon").alias("heat_end"))
        .select(*HEAT_COLUMNS, "main.vr_nach", "main.vr_kon", "heat_end")
    )
    slice_no = F.expr(
        f"(gas_time - vr_nach) * {num_slices} DIV (vr_kon - vr_nach)"
    ).cast("int")
    return (
        shop.join("gas", main_blows)
        .where("vr_nach <= gas_time AND gas_time < vr_kon AND gas_time < heat_end")
        .groupBy(*HEAT_COLUMNS, slice_no.alias("slice_no"))
        .agg(
            F.count("*").alias("samples"),
            *[F.avg(channel).alias(f"avg_{channel}") for channel in ("t", "co", "co2")],
        )
    )
