"""Oxygen flow and lance height features from the lance time series."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.functions.durations import exact_seconds
from heatfeat.functions.statistics import UNWEIGHTED
from heatfeat.operators.asof import asof_join
from heatfeat.operators.running import with_running_aggregates
from heatfeat.schemas import HEAT_COLUMNS, HEAT_KEY
from heatfeat.shop import Shop, isolate_hot_heats

# Maximum time a lance reading is forward-filled before it is considered stale.
MAX_READING_AGE = timedelta(seconds=60)


def lance_features(shop: Shop) -> DataFrame:
    """Aggregate flow and lance height per heat over readings with positive flow before its end."""
    agg_funcs = {
        "min": F.min,
        "max": F.max,
        "avg": UNWEIGHTED.mean,
        "std": UNWEIGHTED.std,
    }
    return (
        shop.replacing("produv", shop["produv"].where("ras > 0"))
        .before_end("produv")
        .groupBy(*HEAT_COLUMNS)
        .agg(
            F.count("*").alias("readings"),
            F.min("sec").alias("first_time"),
            F.max("sec").alias("last_time"),
            *[
                agg_func(channel).alias(f"{prefix}_{channel}")
                for channel in ("ras", "pol")
                for prefix, agg_func in agg_funcs.items()
            ],
        )
    )


@isolate_hot_heats("produv")
def oxygen_blown(shop: Shop) -> DataFrame:
    """Compute the total oxygen blown and blowing time in seconds per heat, up to the heat's end.

    Rows with the same timestamp are averaged into one reading. Each reading applies until the next,
    capped at ``MAX_READING_AGE``. The last reading has zero duration.
    """
    hot_keys = shop.hot_heats("produv")
    readings = (
        hot_keys.gather(shop.before_end("produv"))
        .groupBy(*HEAT_COLUMNS, "sec")
        .agg(F.struct("sec", F.avg("ras").alias("ras")).alias("reading"))
    )
    with_previous = with_running_aggregates(
        readings, HEAT_KEY, ["sec"], maxima=["reading"], hot=hot_keys
    )
    flow = F.col("reading_peak.ras")
    gap_sec = exact_seconds("reading_peak.sec", "sec").cast("double")
    duration_sec = F.least(gap_sec, F.lit(MAX_READING_AGE.total_seconds()))
    return with_previous.groupBy(*HEAT_COLUMNS).agg(
        F.count("*").alias("readings"),
        F.zeroifnull(F.sum(flow * duration_sec) / 60).alias("oxygen"),
        F.zeroifnull(F.sum(F.when(flow > 0, duration_sec))).alias("blowing_sec"),
    )


def gas_with_lance_state(shop: Shop) -> DataFrame:
    """As-of join each gas sample to the latest lance reading, with nulls if missing or stale."""
    return asof_join(
        shop["gas"].select(*HEAT_COLUMNS, "gas_time", "t", "co"),
        shop["produv"].select(*HEAT_COLUMNS, "sec", "ras", "pol"),
        HEAT_KEY,
        point_time="gas_time",
        reading_time="sec",
        tolerance=MAX_READING_AGE,
    )
