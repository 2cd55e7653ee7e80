"""Durations, counts and oxygen use from the operation log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.functions.durations import (
    duration_components,
    whole_minutes,
    whole_seconds,
)
from heatfeat.functions.statistics import Statistics
from heatfeat.schemas import HEAT_COLUMNS
from heatfeat.shop import Shop

# Maps each feature to its unit and a LIKE pattern for the operation names to sum. The O in 'O2' is
# a Latin letter, and ots_chugun_total_sec holds minutes despite its name.
OPERATION_FEATURES = {
    "lom_nagrev_total_minutes": ("minutes", "Нагрев лома"),
    "torcr_count": ("entries", "Полусухое торкрет."),
    "sliv_shlaka_total_sec": ("seconds", "Слив шлака"),
    "garnisazh_cnt": ("entries", "Наведение гарнисажа"),
    "obr_gorl_total_sec": ("seconds", "Обрыв горловины"),
    "ots_02_total_sec": ("seconds", "Отсутствие O2"),
    "ots_chugun_total_sec": ("minutes", "Отсутствие чугуна"),
    "neispr_total_min": ("minutes", "Неиспр.%"),
    "ozhidanie_total_min": ("minutes", "Ожидание%"),
    "zamer_furm_total_min": ("minutes", "Замер положения фурм"),
}

_INTERVAL_COLUMNS = ("vr_nach", "vr_kon")


def operation_features(shop: Shop) -> DataFrame:
    """Compute oxygen use and the duration or count of ten operation types per target heat.

    An operation counts once for each target row of its heat and each heat record that ends after
    it. Durations are truncated to their unit before summing, and empty sums default to 0.
    """
    operations = shop.counted_within("chronom", shop.cutoffs).withColumns(
        {
            "minutes": whole_minutes(*_INTERVAL_COLUMNS),
            "seconds": whole_seconds(*_INTERVAL_COLUMNS),
            "entries": F.lit(1),
        }
    )
    feature_exprs = {"sum_o2": "o2"} | {
        feature: f"IF(nop LIKE '{pattern}', {unit}, NULL)"
        for feature, (unit, pattern) in OPERATION_FEATURES.items()
    }
    stats = Statistics.of(operations)
    totals = operations.groupBy(*HEAT_COLUMNS).agg(
        *[stats.sum(expr).alias(feature) for feature, expr in feature_exprs.items()]
    )
    target_counts = shop.targets.groupBy(*HEAT_COLUMNS).agg(
        F.count("*").alias("target_rows")
    )
    return totals.join(target_counts, list(HEAT_COLUMNS)).selectExpr(
        *HEAT_COLUMNS,
        *[f"{feature} * target_rows AS {feature}" for feature in feature_exprs],
    )


def operation_totals(shop: Shop) -> DataFrame:
    """Compute the count, total duration and oxygen use per heat and operation name.

    Only operations that ended before the heat's end are included.
    """
    return (
        shop.before_end("chronom")
        .groupBy(*HEAT_COLUMNS, "nop")
        .agg(
            F.count("*").alias("operations"),
            F.sum(whole_minutes(*_INTERVAL_COLUMNS)).alias("total_minutes"),
            F.sum(whole_seconds(*_INTERVAL_COLUMNS)).alias("total_seconds"),
            F.sum("o2").alias("sum_o2"),
        )
        .fillna(0, ["total_minutes", "total_seconds", "sum_o2"])
    )


def operation_durations(shop: Shop) -> DataFrame:
    """Return each logged operation with its duration in minutes, seconds and time components."""
    return shop["chronom"].select(
        *HEAT_COLUMNS,
        "nop",
        *_INTERVAL_COLUMNS,
        whole_minutes(*_INTERVAL_COLUMNS).alias("total_minutes"),
        whole_seconds(*_INTERVAL_COLUMNS).alias("total_seconds"),
        *duration_components(*_INTERVAL_COLUMNS),
    )
