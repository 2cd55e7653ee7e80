"""Test that the modelling jobs do not rescan their input for every tree, block or feature."""

import gc
import pickle
import re
from unittest.mock import Mock

import numpy as np
import pytest

from heatfeat.functions.statistics import WEIGHT
from heatfeat.models import encoding, studies
from heatfeat.models.boosting import LabelModel, TreeSettings, examples, fit_models
from heatfeat.models.encoding import INPUTS_COLUMN, Encoder
from heatfeat.models.trees import Split, Tree, make_split_predicate
from heatfeat.settings import overridden
from heatfeat.sources.storage import materialize
from tests.fits import counted_jobs, make_synthetic_table

STUMPS = TreeSettings(depth=1, trees=300)


@pytest.fixture(scope="module")
def table(spark):
    return make_synthetic_table(spark)


def test_permutation_importance_avoids_scoring_a_copy_per_feature(table, monkeypatch):
    models = fit_models(table, TreeSettings(trees=4))
    pair_df = table.where("nplv IN (1, 2)")
    swapped_df = pair_df.drop("smooth").join(
        pair_df.selectExpr("3 - nplv AS nplv", "smooth"), "nplv"
    )
    expected = [
        sum(abs(row.tst - row.pred_tst) for row in models.score(df).collect()) / 2
        for df in (pair_df, swapped_df)
    ]
    monkeypatch.delattr(type(models), "score_inputs")
    actual = {
        row[:2]: row
        for row in studies.compute_permutation_importance(models, pair_df).collect()
    }
    assert list(actual["tst", "smooth"][2:4]) == pytest.approx(expected)
    assert (
        actual["tst", "smooth"].importance != 0 == actual["tst", "constant"].importance
    )


def test_labels_with_same_settings_share_at_most_one_pass_per_level(spark, table):
    with counted_jobs(spark) as jobs:
        fit_models(table, TreeSettings(depth=2, trees=25))
    assert 25 < len(jobs) < 75


def test_continued_stump_training_runs_no_spark_jobs(spark, table):
    settings = TreeSettings(depth=1, trees=20)
    with examples(table) as data:
        initial_model = data.grow(LabelModel("tst", data.encoder.names), settings)
        with counted_jobs(spark) as jobs:
            continued_model = data.grow(initial_model, settings)
        with counted_jobs(spark) as recompute_jobs:
            recomputed_model = data.grow(initial_model, settings)
    assert (len(jobs), len(recompute_jobs)) == (0, 1)
    for actual, expected in zip(
        continued_model.trees, recomputed_model.trees, strict=True
    ):
        assert [split[:3] for split in actual.splits] == [
            split[:3] for split in expected.splits
        ]
        assert actual.values == pytest.approx(expected.values, abs=1e-9)


@pytest.mark.parametrize("per_scan, scans", [(32, 1), (2, 3)])
def test_feature_mean_and_missing_flag_share_one_scan(
    spark, table, monkeypatch, per_scan, scans
):
    monkeypatch.setattr(encoding, "FEATURES_PER_SCAN", per_scan)
    monkeypatch.setattr(encoding, "_effects", Mock())
    with counted_jobs(spark) as single_scan_jobs:
        means = encoding._compute_means(table)
    with counted_jobs(spark) as jobs:
        encoder = Encoder.fit(table)
    assert (list(encoder.fill_values.items()), encoder.flagged) == (
        list(means.items()),
        ["gappy"],
    )
    assert len(jobs) == scans * len(single_scan_jobs)


@pytest.mark.parametrize("splits, size", [(3, 1), (255, 1), (256, 2)])
def test_leaf_indices_use_smallest_dtype(splits, size):
    values = np.arange(splits + 1.0)
    tree = Tree(
        [Split(leaf, 0, leaf + 0.5, 1.0) for leaf in range(splits)], list(-values)
    )
    assert tree.leaves(make_split_predicate([values])).itemsize == size
    assert tree.predict(make_split_predicate([values])).tolist() == tree.values


def test_encoded_rows_are_shuffled_once(table, monkeypatch):
    monkeypatch.setattr("heatfeat.models.boosting.MAX_PARTITION_ROWS", 600)
    with examples(table) as data:
        plan = data.rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert dict(data.rows.groupBy(WEIGHT).count().collect()) == {1: 771, 3: 129}


def test_numeric_features_are_packed_into_arrays_before_category_joins(
    table, either_route
):
    with_grade_df = table.selectExpr("*", "nullif(string(nplv % 3), '0') AS grade")
    with_grade_df = with_grade_df.withMetadata("grade", {"extractor": "made_up"})
    encoded_df = Encoder.fit(with_grade_df).encode(with_grade_df)
    plan = encoded_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "smooth" not in plan.partition("Join")[0]
    inputs = dict(encoded_df.select("nplv", INPUTS_COLUMN).collect())
    for row in with_grade_df.collect():
        assert row.smooth in inputs[row.nplv][:5]
        assert any(inputs[row.nplv][5:9]) == (row.grade is not None)
        assert inputs[row.nplv][9:] == [row.gappy is None, row.grade is None]


def test_wide_table_encoding_stays_under_jit_method_size_limit(spark, table):
    features = [
        (table.gappy + i).alias(f"x{i:02d}", metadata={"extractor": "made_up"})
        for i in range(78)
    ]
    wide_df = materialize(table.select("nplv", "tst", "c", *features))
    encoder = Encoder.fit(wide_df)
    encoded_df = encoder.encode(wide_df)
    inputs = {row.nplv: row[INPUTS_COLUMN] for row in encoded_df.collect()}
    for nplv, _, _, *values in wide_df.collect():
        is_missing = values[0] is None
        imputed = encoder.fill_values.values() if is_missing else values
        assert inputs[nplv] == [*imputed, *[is_missing] * len(features)]
    debug = spark._jvm.org.apache.spark.sql.execution.debug.package
    generated_code = debug.codegenString(
        encoded_df._jdf.queryExecution().executedPlan()
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < 8_000
    )
