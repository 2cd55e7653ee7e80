"""Baseline predictor that uses the median labels of a heat's steel grade.

The models must beat this baseline, and it is the fallback when they cannot be run. A heat whose
grade is unknown or unseen gets the global medians.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.evaluation.folds import NUM_FOLDS, modulo_fold
from heatfeat.evaluation.metrics import hit_rate, with_hit_metrics
from heatfeat.features.targets import valid_targets
from heatfeat.functions.statistics import WEIGHT
from heatfeat.operators.percentiles import lower_median, rank_values
from heatfeat.operators.skew import lookup_join
from heatfeat.schemas import HEAT_COLUMNS, LABELS
from heatfeat.shop import Shop
from heatfeat.sources.storage import materialize


def predict_by_grade(shop: Shop) -> DataFrame:
    """Return one prediction per test heat, using grade medians from all labelled rows."""
    train = _targets_with_grade(shop, "train").withColumn("fold", F.lit(0))
    test = (
        _targets_with_grade(shop, "test")
        .select("nplv", "grade", F.lit(0).alias("fold"))
        .distinct()
    )
    predictions = _predict(test, _compute_medians(train))
    return predictions.select(
        "nplv", *[F.col(f"pred_{label}").alias(label) for label in LABELS]
    )


def cross_validate_by_grade(shop: Shop, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return the hit rate of each fold, using medians computed from the other folds."""
    targets = _targets_with_grade(shop, "train").withColumn(
        "fold", modulo_fold(num_folds)
    )
    other_folds = F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))
    medians = _compute_medians(targets.withColumn("fold", F.explode(other_folds)))
    return hit_rate(with_hit_metrics(_predict(targets, medians)), ["fold"])


def _targets_with_grade(shop: Shop, dataset: str) -> DataFrame:
    subset = shop.only(dataset)
    return lookup_join(valid_targets(subset), subset.grades, HEAT_COLUMNS, "left")


def _compute_medians(df: DataFrame) -> DataFrame:
    """Compute lower medians per ``fold`` and grade. The null grade holds the global medians."""
    grades = F.array_distinct(F.array("grade", F.lit(None)))
    group_cols = ["fold", "grade", "label"]
    frequencies = (
        df.withColumn("grade", F.explode(grades))
        .unpivot(["fold", "grade"], list(LABELS), "label", "value")
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias(WEIGHT))
    )
    medians = (
        rank_values(frequencies, group_cols, "value")
        .groupBy(*group_cols)
        .agg(lower_median("value").alias("median"))
    )
    return materialize(
        medians.groupBy("fold", "grade").pivot("label", list(LABELS)).max("median")
    )


def _predict(df: DataFrame, medians: DataFrame) -> DataFrame:
    def build_lookup(alias: str, keys: Sequence[str], condition: str) -> DataFrame:
        return medians.where(condition).select(*keys, F.struct(*LABELS).alias(alias))

    join_keys = ["fold", "grade"]
    df = lookup_join(
        df, build_lookup("of_grade", join_keys, "grade IS NOT NULL"), join_keys, "left"
    )
    global_medians = F.broadcast(build_lookup("of_all", ["fold"], "grade IS NULL"))
    return df.join(global_medians, "fold", "left").withColumns(
        {
            f"pred_{label}": F.coalesce(f"of_grade.{label}", f"of_all.{label}")
            for label in LABELS
        }
    )
