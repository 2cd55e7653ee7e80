"""Tests for model accuracy on held-out heats and for data leakage."""

import json
from dataclasses import replace
from pathlib import Path
from statistics import mean

import pytest
from pyspark.sql import functions as F

from heatfeat.evaluation.folds import assign_folds
from heatfeat.features.table import feature_table, model_inputs, training_table
from heatfeat.models import boosting, queries
from heatfeat.models.boosting import TreeSettings, examples, fit_models
from heatfeat.schemas import LABELS
from heatfeat.shop import Shop
from heatfeat.sources.storage import SharedPath, materialize
from tests.accuracy import (
    assert_valid_predictions,
    read_test_heats,
    read_labels,
)
from tests.compare import assert_same_rows
from tests.tables import at, write_tables

# Two trees are enough to detect label leakage and keep the tests fast.
SMALL_MODEL_SETTINGS = TreeSettings(trees=2)


def fit_small_models(train_df):
    return fit_models(train_df, SMALL_MODEL_SETTINGS)


def with_perturbed_labels(df, condition):
    perturbed = {
        label: F.when(condition, F.col(label) * 3).otherwise(F.col(label))
        for label in LABELS
    }
    return materialize(df.withColumns(perturbed).repartition(5))


@pytest.fixture(scope="module")
def train(spark, small_shop):
    return training_table(Shop.from_folder(spark, small_shop))


@pytest.fixture(scope="module")
def labels(large_shop):
    return read_labels(large_shop)


class TestLeaks:

    def test_labels_are_not_used_as_features(self, train):
        assert not {"nplv", *LABELS, "plavka_vr_kon"} & set(model_inputs(train))
        dfs = train, materialize(train.withColumn("c", F.col("tst")))
        assert_same_rows(
            *(fit_small_models(df).predict(df).drop("c").collect() for df in dfs)
        )


def test_saved_models_score_edge_case_heats_without_training_data(
    spark, awkward_shop, tmp_path
):
    shop = Shop.from_folder(spark, awkward_shop)
    models = fit_models(
        training_table(shop), TreeSettings(depth=4, trees=2, min_leaf_rows=1)
    )
    models.save(SharedPath(spark, tmp_path / "models"))
    for table in ("sample_submission", "plavki", "chugun", "chronom", "sip", "gas"):
        (tmp_path / f"{table}.parquet").symlink_to(
            Path(awkward_shop, f"{table}.parquet")
        )
    predictions = queries.score_heats(
        spark, str(tmp_path), str(tmp_path / "models")
    ).collect()
    assert_valid_predictions(predictions, read_test_heats(awkward_shop))
    assert_same_rows(predictions, models.predict(feature_table(shop, "test")).collect())


def test_models_learn_rare_grades_and_score_unseen_grades(spark, tmp_path):
    grades = [n % 40 for n in range(8_000)] + [40 + n % 80 for n in range(640)]
    labels = [1600.0 + (grade >= 40) * (grade % 5 - 2) * 60 for grade in grades]
    data_dir = write_tables(
        tmp_path,
        target_train=[
            {"nplv": n, "tst": tst, "c": 0.0} for n, tst in enumerate(labels)
        ],
        plavki=[
            {"nplv": n, "plavka_nmz": f"grade {grade}"}
            for n, grade in enumerate(grades)
        ],
    )
    df = training_table(Shop.from_folder(spark, data_dir))
    models = fit_models(df.where("nplv < 8560"), TreeSettings(depth=3, trees=3))
    holdout_rows = models.score(df.where("nplv >= 8560")).collect()
    assert len(holdout_rows) == 80 and all(
        abs(row.pred_tst - row.tst) < 20 for row in holdout_rows
    )
    unseen_grade_df = models.predict(df.withColumn("plavka_nmz", F.lit("new")))
    assert unseen_grade_df.first().tst == pytest.approx(1600, abs=1)


def test_models_distinguish_missing_gas_log_from_average_readings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        target_train=[
            {"nplv": n, "tst": 1600.0 + 90 * (n < 12), "c": 0.0} for n in range(900)
        ],
        plavki=[{"nplv": n, "plavka_vr_kon": at(9)} for n in range(900)],
        gas=[{"nplv": n, "gas_time": at(0), "t": n % 3 - 1.0} for n in range(12, 900)],
    )
    train_df = training_table(Shop.from_folder(spark, data_dir))
    stump = fit_models(train_df, TreeSettings(depth=1, trees=1))
    assert all(
        row.pred_tst == pytest.approx(row.tst)
        for row in stump.score(train_df).collect()
    )


def test_multi_partition_fit_matches_single_partition_fit(train, monkeypatch):
    expected = fit_small_models(train).predict(train).collect()
    monkeypatch.setattr(boosting, "MAX_PARTITION_ROWS", 80)
    with examples(train) as data:
        assert data.rows.rdd.getNumPartitions() > 3
    assert_same_rows(fit_small_models(train).predict(train).collect(), expected)


def test_overflowing_feature_is_treated_as_missing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        target_train=[{"nplv": n, "tst": 1650.0, "c": 0.05} for n in (1, 2)],
        plavki=[{"plavka_vr_kon": at(9)}],
        gas=[{"gas_time": at(0), "t": t} for t in (1.7e308, 1.6e308, -1.7e308)],
    )
    train_df = training_table(Shop.from_folder(spark, data_dir))
    assert_valid_predictions(
        fit_small_models(train_df).predict(train_df).collect(), [1, 2]
    )
