"""Tests for the correctness and Spark job counts of histogram-based tree training."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor

from heatfeat.functions.statistics import WEIGHT
from heatfeat.models import boosting
from heatfeat.models.boosting import HeatModels, LabelModel, TreeSettings, examples
from heatfeat.models.encoding import INPUTS_COLUMN
from tests.fits import FEATURES, counted_jobs, make_synthetic_table


@pytest.fixture(scope="module")
def table(spark):
    return make_synthetic_table(spark)


@pytest.mark.parametrize("depth, trees", [(0, 2), (1, 40), (2, 36), (3, 4)])
def test_predictions_errors_and_importances_match_spark_ml(
    table, monkeypatch, depth, trees
):
    monkeypatch.setattr(boosting, "MAX_PARTITION_ROWS", 600)
    with examples(table) as data:
        model = data.grow(LabelModel("tst", FEATURES), TreeSettings(depth, 0.2, trees))
        vectors_df = data.rows.withColumn("features", array_to_vector(INPUTS_COLUMN))
        params = {
            "maxDepth": depth,
            "stepSize": 0.2,
            "maxIter": trees,
            "minInstancesPerNode": 10,
        }
        spark_model = GBTRegressor(labelCol="tst", weightCol=WEIGHT, **params).fit(
            vectors_df
        )
        scored_df = HeatModels(data.encoder, {"tst": model}).score_inputs(
            spark_model.transform(vectors_df)
        )
        assert all(
            row.pred_tst == pytest.approx(row.prediction, abs=1e-8)
            for row in scored_df.collect()
        )
        for loss in boosting.LOSSES:
            expected_errors = list(spark_model.evaluateEachIteration(vectors_df, loss))
            assert data.errors(model, loss) == pytest.approx(expected_errors)
        expected_importances = dict.fromkeys(FEATURES, 0.0)
        for slot, importance in zip(
            data.encoder.slots, spark_model.featureImportances.toArray()
        ):
            expected_importances[slot.feature] += importance
        assert data.importances(model, trees) == pytest.approx(expected_importances)


def test_concurrently_trained_models_share_spark_jobs(spark, table):
    settings = TreeSettings(depth=2, trees=15)
    sequential_models = {}
    with examples(table) as data:
        data.grow(LabelModel("c", FEATURES), TreeSettings(trees=1))
        with counted_jobs(spark) as sequential_jobs:
            for label in ("tst", "c"):
                sequential_models[label] = data.grow(
                    LabelModel(label, data.encoder.names), settings
                )
        with counted_jobs(spark) as concurrent_jobs:
            concurrent_models = data.per_label(
                lambda initial_model: data.grow(initial_model, settings)
            )
    assert concurrent_models == sequential_models
    assert 15 < len(concurrent_jobs) < 2 / 3 * len(sequential_jobs) <= 40


def test_single_pass_often_builds_two_tree_levels(spark, table):
    with examples(table) as data:
        model = data.grow(LabelModel("tst", FEATURES), TreeSettings(trees=1))
        with counted_jobs(spark) as jobs:
            data.grow(model, TreeSettings(depth=2, trees=20))
    assert 20 < len(jobs) < 32


def test_training_leaves_no_persisted_rdds(spark, table):
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with examples(table) as data:
        data.errors(
            data.grow(LabelModel("c", FEATURES), TreeSettings(trees=2)), "absolute"
        )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
