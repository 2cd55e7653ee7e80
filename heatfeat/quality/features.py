"""Feature quality checks: coverage, train/test drift and label correlation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatfeat.features.blow import blow_samples
from heatfeat.features.table import numeric_inputs
from heatfeat.features.targets import valid_targets
from heatfeat.functions.literals import sql_text
from heatfeat.functions.statistics import UNWEIGHTED, correlation
from heatfeat.operators.frames import create_local_df, union_all
from heatfeat.schemas import HEAT_COLUMNS, LABELS, MODES
from heatfeat.shop import Shop


def compute_feature_coverage(shop: Shop) -> DataFrame:
    """Compute the share of the feature table's heats that each source covers, per dataset."""
    source_dfs = {
        "plavki": shop["plavki"],
        "chugun": shop["chugun"],
        "operations": shop.heats_seen_before_end("chronom"),
        "additions": shop.heats_seen_before_end("sip"),
        "gas": shop.heats_seen_before_end("gas"),
        "blow": blow_samples(shop),
    }
    dfs_by_flag = {"wanted": valid_targets(shop), **source_dfs}
    heat_flags_df = (
        union_all(
            df.select(*HEAT_COLUMNS, F.lit(True).alias(name))
            for name, df in dfs_by_flag.items()
        )
        .groupBy(*HEAT_COLUMNS)
        .agg(*[F.bool_or(name).alias(name) for name in dfs_by_flag])
        .where("wanted")
    )
    return (
        heat_flags_df.groupBy("dataset")
        .agg(
            F.count("*").alias("heats"),
            *[F.count(name).alias(name) for name in source_dfs],
        )
        .unpivot(["dataset", "heats"], list(source_dfs), "source", "covered_heats")
        .selectExpr(
            "dataset",
            "source",
            "heats",
            "covered_heats",
            "covered_heats / heats AS covered_share",
        )
    )


def compute_train_test_drift(features_df: DataFrame) -> DataFrame:
    """Profile each numeric feature in train and test, and compute the shift of its mean.

    The shift is measured in training standard deviations.
    """
    value_exprs = {mode: f"IF(dataset = '{mode}', value, NULL)" for mode in MODES}
    counts = [
        F.expr(f"count_if(dataset = '{mode}' AND value {predicate}) AS {mode}_{name}")
        for mode in MODES
        for name, predicate in {"values": "IS NOT NULL", "nulls": "IS NULL"}.items()
    ]
    means = [UNWEIGHTED.mean(value_exprs[mode]).alias(f"{mode}_mean") for mode in MODES]
    train_std = UNWEIGHTED.std(value_exprs["train"]).alias("train_std")
    profiles_df = _aggregate_per_feature(
        features_df, ["dataset"], [*counts, *means, train_std]
    )
    return profiles_df.selectExpr(
        "*", "try_divide(test_mean - train_mean, train_std) AS mean_shift"
    )


def compute_feature_label_correlation(train_df: DataFrame) -> DataFrame:
    """Compute each label's Pearson correlation with the non-null values of each numeric feature."""
    correlations = [correlation("value", label).alias(label) for label in LABELS]
    return (
        _aggregate_per_feature(
            train_df, LABELS, [F.count("value").alias("pairs"), *correlations]
        )
        .unpivot(["feature", "pairs"], list(LABELS), "label", "correlation")
        .select("label", "feature", "pairs", "correlation")
    )


def _aggregate_per_feature(
    df: DataFrame, keep_cols: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Unpivot the numeric features and aggregate each one's ``value``.

    Placeholder rows ensure that every feature appears in the result, even for an empty input.
    """
    feature_cols = numeric_inputs(df)
    casts_sql = ", ".join(f"double(`{name}`)" for name in feature_cols)
    values_df = df.selectExpr(
        *keep_cols, f"posexplode(array({casts_sql})) AS (place, value)"
    )
    placeholders_df = create_local_df(
        df.sparkSession, [[i] for i in range(len(feature_cols))], "place int"
    )
    aggregated_df = (
        union_all([values_df, placeholders_df]).groupBy("place").agg(*agg_exprs)
    )
    feature_expr = f"array({', '.join(map(sql_text, feature_cols))})[place] AS feature"
    return aggregated_df.selectExpr(feature_expr, "* EXCEPT (place)")
