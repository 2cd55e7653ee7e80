"""Validate and filter target rows for training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.schemas import EXCLUDED_HEATS, HEAT_COLUMNS, LABELS
from heatfeat.shop import Shop


def screen_targets(
    shop: Shop, excluded_heats: Sequence[int] = EXCLUDED_HEATS
) -> DataFrame:
    """Tag each target row with a ``verdict`` of ``excluded``, ``no_label`` or ``kept``.

    Rows are validated independently, and only train rows require non-null labels.
    """
    verdict = (
        F.when(F.col("nplv").isin(list(excluded_heats)), "excluded")
        .when(F.expr("dataset = 'train' AND (tst IS NULL OR c IS NULL)"), "no_label")
        .otherwise("kept")
    )
    return shop.targets.select(*HEAT_COLUMNS, *LABELS, verdict.alias("verdict"))


def valid_targets(
    shop: Shop, excluded_heats: Sequence[int] = EXCLUDED_HEATS
) -> DataFrame:
    """Return the target rows that pass validation, preserving duplicates."""
    return (
        screen_targets(shop, excluded_heats).where("verdict = 'kept'").drop("verdict")
    )
