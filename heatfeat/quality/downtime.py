"""Daily downtime report for the shop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatfeat.functions.durations import ONE_MICROSECOND, exact_seconds
from heatfeat.shop import Shop

# Maps each downtime cause to the prefix of its operation names.
CAUSES = {"fault": "Неиспр.", "wait": "Ожидание", "shortage": "Отсутствие"}

SECONDS_PER_DAY = 24 * 60 * 60


def compute_daily_downtime(shop: Shop) -> DataFrame:
    """Compute the number of stoppages and the seconds of downtime per calendar day and cause.

    A mistyped year makes a stoppage span thousands of days, so stoppages are not exploded by day.
    Each one opens on its first day and closes after its last; a running sum by date gives the
    number open. Each counts as a full day, minus the time before its start and after its end.
    """
    cause = F.coalesce(
        *[
            F.when(F.col("nop").startswith(prefix), name)
            for name, prefix in CAUSES.items()
        ]
    )
    stoppages_df = (
        shop["chronom"]
        .select(cause.alias("cause"), "vr_nach", "vr_kon")
        .where("cause IS NOT NULL AND vr_nach < vr_kon")
        .selectExpr(
            "*",
            "date(vr_nach) AS first_day",
            f"date(vr_kon - {ONE_MICROSECOND}) AS last_day",
        )
    )
    seconds_before_start = exact_seconds("CAST(first_day AS TIMESTAMP_NTZ)", "vr_nach")
    seconds_after_end = exact_seconds("vr_kon", "CAST(last_day + 1 AS TIMESTAMP_NTZ)")
    events = F.stack(
        F.lit(3),
        *(F.col("first_day"), F.lit(1), seconds_before_start),
        *(F.col("last_day"), F.lit(0), seconds_after_end),
        *(F.col("last_day") + 1, F.lit(-1), F.lit(None)),
    )
    window = Window.partitionBy("cause").orderBy("day")
    lost_seconds = F.expr(
        f"operations * {SECONDS_PER_DAY} - IF(shop_day = day, unused, 0)"
    )
    return (
        stoppages_df.select("cause", events.alias("day", "opened", "unused"))
        .groupBy("cause", "day")
        .agg(
            F.sum("opened").alias("opened"),
            F.zeroifnull(F.sum("unused")).alias("unused"),
        )
        .withColumns(
            {
                "operations": F.sum("opened").over(window),
                "next_day": F.lead("day").over(window),
            }
        )
        .where("operations > 0")
        .withColumn("shop_day", F.expr("explode(sequence(day, next_day - 1))"))
        .select(
            "shop_day",
            "cause",
            "operations",
            lost_seconds.cast("double").alias("lost_seconds"),
        )
    )
