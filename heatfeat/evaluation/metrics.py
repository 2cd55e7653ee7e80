"""Hit rate, the business metric: how often a prediction is accurate enough for the shop to use."""

from collections.abc import Sequence

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.features.targets import valid_targets
from heatfeat.schemas import HEAT_COLUMNS, LABELS
from heatfeat.shop import Shop

# A hit has an absolute error strictly below the tolerance (tst in degrees, c in percent carbon).
TOLERANCES = {"tst": 20.0, "c": 0.02}


def with_hit_metrics(df: DataFrame) -> DataFrame:
    """Add absolute errors and hit flags to rows with labels, ``pred_tst`` and ``pred_c``.

    A missing prediction has a null error and counts as a miss.
    """
    errors = {label: F.abs(F.col(label) - F.col(f"pred_{label}")) for label in LABELS}
    hits = {
        label: F.coalesce(errors[label] < TOLERANCES[label], F.lit(False))
        for label in LABELS
    }
    return df.select(
        "*",
        *[error.alias(f"{label}_error") for label, error in errors.items()],
        *[hit.alias(f"{label}_hit") for label, hit in hits.items()],
    )


def prediction_hits(shop: Shop, predictions: DataFrame) -> DataFrame:
    """Evaluate ``predictions`` (one row per ``nplv``) against every labelled training row.

    Predictions are joined to labels by key, never by position. A heat without one counts as a miss.
    """
    keyed_predictions = predictions.select(
        F.lit("train").alias("dataset"),
        "nplv",
        *[F.col(label).alias(f"pred_{label}") for label in LABELS],
    )
    labelled = valid_targets(shop.only("train"))
    return with_hit_metrics(
        shop.hot_heats("target_train").join(labelled, keyed_predictions, "left")
    )


def hit_rate(hits: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the hits per label and average the hit rates of the two labels."""
    return hit_summary(hits, group_cols).drop("tst_mae", "c_mae")


def hit_rate_by_grade(shop: Shop, predictions: DataFrame) -> DataFrame:
    """Compute the hit rate and mean absolute errors per steel grade for error analysis."""
    hits = prediction_hits(shop, predictions)
    hits_with_grade = shop.hot_heats("target_train").join(hits, shop.grades, "left")
    return hit_summary(hits_with_grade, ["grade"]).drop("tst_hits", "c_hits")


def daily_hit_rate(shop: Shop, predictions: DataFrame) -> DataFrame:
    """Compute the hit rate per production day (the heat's end date, or null if unknown)."""
    end_dates = shop.heat_ends.select(
        *HEAT_COLUMNS, F.to_date("heat_end").alias("shop_day")
    )
    hits = prediction_hits(shop, predictions)
    return hit_rate(
        shop.hot_heats("target_train").join(hits, end_dates, "left"), ["shop_day"]
    )


class HitRateEvaluator(Evaluator):
    """Spark ML evaluator for the hit rate, for use with tuners such as ``CrossValidator``."""

    def _evaluate(self, dataset: DataFrame) -> float:
        rate = hit_rate(with_hit_metrics(dataset)).first().hit_rate
        return float("nan") if rate is None else rate


def hit_summary(hits: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the sample count, hit counts, hit rate and mean absolute errors."""
    sample_count = F.count("*")
    tst_hits = F.count_if("tst_hit")
    c_hits = F.count_if("c_hit")
    return hits.groupBy(*group_cols).agg(
        sample_count.alias("samples"),
        tst_hits.alias("tst_hits"),
        c_hits.alias("c_hits"),
        F.try_divide(tst_hits + c_hits, 2 * sample_count).alias("hit_rate"),
        *[F.avg(f"{label}_error").alias(f"{label}_mae") for label in LABELS],
    )
