"""Features for the type, weight and order of bulk material additions to the converter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatfeat.functions.statistics import UNWEIGHTED, WEIGHT, Statistics
from heatfeat.operators.frames import move_columns_first
from heatfeat.operators.intervals import flatten
from heatfeat.operators.running import with_row_number
from heatfeat.schemas import HEAT_COLUMNS, HEAT_KEY
from heatfeat.shop import Shop, isolate_hot_heats

# Bulk materials with dedicated features. Maps each feature prefix to the exact name in the log.
MATERIALS = {
    "ugol": "Уголь ТО",
    "flumag": "ФЛЮМАГ",
    "uzvcoi": "изв_ЦОИ",
    "flusfomi": "Флюс ФОМИ",
}


def addition_features(shop: Shop) -> DataFrame:
    """Compute per-heat weight statistics for four materials, and the first and last material added.

    An addition counts once per heat record that ends after it. Undefined statistics default to 0.
    Timestamp ties are broken by material name in ascending order.
    """
    additions = shop.counted_within("sip", shop.cutoffs)
    stats = Statistics.of(additions)
    features = additions.groupBy(*HEAT_KEY).agg(
        *[
            column
            for prefix in MATERIALS
            for column in _material_aggregates(prefix, stats)
        ],
        F.expr("min(struct(dat_otd, nmsyp)).nmsyp AS first_sip"),
        F.expr("max(struct(dat_otd, nmsyp)).nmsyp AS last_sip"),
    )
    return move_columns_first(features, *HEAT_COLUMNS)


def _material_aggregates(prefix: str, stats: Statistics) -> list[Column]:
    weight_kg = f"IF(nmsyp = '{MATERIALS[prefix]}', vssyp, NULL)"
    return [
        stats.count(weight_kg).alias(f"{prefix}_cnt"),
        stats.sum(weight_kg).alias(f"{prefix}_sum"),
        F.zeroifnull(stats.mean(weight_kg)).alias(f"{prefix}_avg"),
        F.zeroifnull(stats.std(weight_kg)).alias(f"{prefix}_std"),
    ]


@isolate_hot_heats("sip")
def numbered_additions(shop: Shop) -> DataFrame:
    """Number each heat's additions in chronological and reverse order.

    An addition appears once per heat record that ends after it. Timestamp ties are broken by name,
    weight and code.
    """
    # If a heat has very many records, hot keys can only be detected from the joined rows.
    hot_keys = None if shop.hot_heats("plavki") else shop.hot_heats("sip")
    additions = shop.paired_with_ends("sip").drop("heat_end")
    numbered = with_row_number(
        additions, HEAT_KEY, ["dat_otd", "nmsyp", "vssyp", "vdsyp"], hot_keys
    )
    return numbered.selectExpr(
        *HEAT_COLUMNS,
        "row_no AS seq_no",
        "row_count + 1 - row_no AS seq_no_inv",
        "vdsyp",
        "nmsyp",
        "vssyp",
        "dat_otd",
    )


def material_statistics(shop: Shop) -> DataFrame:
    """Compute addition counts and weight statistics per heat and material, up to the heat's end."""
    is_skewness_defined = F.expr("count(*) >= 3 AND min(vssyp) < max(vssyp)")
    return (
        shop.before_end("sip")
        .groupBy(*HEAT_COLUMNS, "nmsyp")
        .agg(
            F.count("*").alias("drops"),
            F.sum("vssyp").alias("sum_weight"),
            UNWEIGHTED.mean("vssyp").alias("avg_weight"),
            F.zeroifnull(UNWEIGHTED.std("vssyp")).alias("std_weight"),
            F.when(is_skewness_defined, F.round(F.skewness("vssyp"), 8)).alias(
                "skew_weight"
            ),
        )
    )


@isolate_hot_heats("sip")
def additions_by_blow_phase(shop: Shop) -> DataFrame:
    """Aggregate additions per heat and blow phase: ``before``, ``during``, ``between``, ``after``.

    Additions in a heat with no oxygen blow get the phase ``no_blow``. None is counted twice.
    """
    hot_keys = shop.hot_heats("sip")
    blowing_period = shop.blows.rows.groupBy(*HEAT_COLUMNS).agg(
        F.min("since").alias("first_start"), F.max("until").alias("last_end")
    )
    additions = flatten(shop.blows).match(
        shop.before_end("sip"), "dat_otd", "left", hot_keys
    )
    phase = (
        F.when(F.col("first_start").isNull(), "no_blow")
        .when(F.col(WEIGHT).isNotNull(), "during")
        .when(F.col("dat_otd") < F.col("first_start"), "before")
        .when(F.col("dat_otd") > F.col("last_end"), "after")
        .otherwise("between")
    )
    return (
        hot_keys.join(additions, blowing_period, "left")
        .groupBy(*HEAT_COLUMNS, phase.alias("phase"))
        .agg(
            F.count("*").alias("drops"),
            F.sum("vssyp").alias("sum_weight"),
            F.count_distinct("nmsyp").alias("materials"),
        )
    )
