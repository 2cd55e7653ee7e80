"""Modelling jobs that run on a data directory or a data lake.

A job's ``search`` or ``settings`` argument sets the models to fit and the search time budget.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heatfeat.concurrency import map_concurrently
from heatfeat.evaluation.folds import holdout_split
from heatfeat.features import table
from heatfeat.features.additions import addition_features
from heatfeat.features.charge import scrap_features
from heatfeat.features.lance import lance_features
from heatfeat.models import encoding, studies
from heatfeat.models.boosting import (
    PREDICTION_SCHEMA,
    HeatModels,
    TreeSettings,
    compute_business_metrics,
    fit_models,
    estimate_fit_parallelism,
    average_predictions,
)
from heatfeat.operators.frames import create_local_df
from heatfeat.shop import Job
from heatfeat.sources.lake import open_shop
from heatfeat.sources.storage import (
    SharedPath,
    materialize,
    resolve_work_dir,
    write_table,
)

log = logging.getLogger(__name__)

CANDIDATES = {}


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the six categorical features of train and test rows, fitting on train only."""
    features_df = table.assemble(
        open_shop(spark, data_dir), {"addition_features": addition_features}
    )
    features_df = materialize(
        features_df.select(
            "dataset", "nplv", *encoding.get_categorical_columns(features_df)
        )
    )
    return encoding.encode_categories(
        features_df, features_df.where("dataset = 'train'")
    )


def impute_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 78 numeric features with nulls imputed, and return the overview columns."""
    features_df = materialize(table.assemble(open_shop(spark, data_dir)))
    imputed_df = encoding.impute(features_df, features_df.where("dataset = 'train'"))
    output_df = write_table(
        imputed_df, resolve_work_dir(spark, out_dir, "features") / "filled_features"
    )
    overview_columns = [
        name for name in table.OVERVIEW_COLUMNS if name in output_df.columns
    ]
    return output_df.select("dataset", *overview_columns, "missing_features")


def evaluate_added_features(
    spark: SparkSession,
    data_dir: str,
    extractors: Sequence[Job] = (lance_features, scrap_features),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Cross-validate the same models with and without extra features (default: lance and scrap)."""
    extended_df = table.training_table(
        open_shop(spark, data_dir), table.extend_extractors(extractors)
    )
    if len(extended_df.select("nplv").distinct().take(2)) < 2:
        return create_local_df(spark, [], studies.FEATURE_SET_SCORES_SCHEMA)
    base_extractors = {"static_features", *table.LOG_EXTRACTORS}
    added_columns = [
        feature.name
        for feature in table.list_features(extended_df)
        if feature.extractor not in base_extractors
    ]
    return studies.cross_validate_feature_sets(
        extended_df, added_columns, partial(fit_models, settings=settings)
    )


def score_heats(spark: SparkSession, data_dir: str, models_dir: str) -> DataFrame:
    """Predict the test heats with saved models. No training table is read."""
    models = HeatModels.load(SharedPath(spark, models_dir))
    return models.predict(table.feature_table(open_shop(spark, data_dir), "test"))


def _build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return table.training_table(open_shop(spark, data_dir))
