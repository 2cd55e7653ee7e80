"""Features available before a heat starts: the heat record, hot metal and scrap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.operators.skew import many_to_many_join
from heatfeat.schemas import HEAT_COLUMNS, HEAT_KEY
from heatfeat.shop import Shop


def static_features(shop: Shop) -> DataFrame:
    """Left join each target row to its heat records and hot-metal analyses.

    Duplicate join keys multiply the rows. Heats without a record or analysis are kept, with nulls.
    """
    with_records = many_to_many_join(
        shop.targets.select(*HEAT_COLUMNS), shop["plavki"], HEAT_KEY, "left"
    )
    return many_to_many_join(with_records, shop["chugun"], HEAT_KEY, "left")


def scrap_features(shop: Shop) -> DataFrame:
    """Compute each heat's scrap totals, main scrap type and scrap share of the metal charge.

    The main type is the heaviest to the nearest gram, with ties broken by the smallest code.
    """
    scrap_by_type = (
        shop["lom"]
        .groupBy(*HEAT_COLUMNS, "vdl")
        .agg(F.count("*").alias("loads"), F.sum("ves").alias("ves"))
    )
    scrap = scrap_by_type.groupBy(*HEAT_COLUMNS).agg(
        F.sum("loads").alias("loads"),
        F.count("*").alias("kinds"),
        F.sum("ves").alias("scrap_weight"),
        F.min(F.struct(-F.round("ves", 3), "vdl", "ves")).alias("main"),
    )
    hot_metal = (
        shop["chugun"].groupBy(*HEAT_COLUMNS).agg(F.avg("ves").alias("hot_metal"))
    )
    return scrap.join(hot_metal, list(HEAT_COLUMNS), "left").selectExpr(
        *HEAT_COLUMNS,
        "loads",
        "kinds",
        "scrap_weight",
        "main.vdl AS main_vdl",
        "try_divide(main.ves, scrap_weight) AS main_share",
        "try_divide(scrap_weight, scrap_weight + hot_metal) AS scrap_share",
    )
