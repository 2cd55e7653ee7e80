"""Test fold assignment and the hit rate metric."""

from collections import Counter
from itertools import pairwise

import pytest

from heatfeat.evaluation import queries
from heatfeat.evaluation.folds import assign_folds
from heatfeat.evaluation.metrics import HitRateEvaluator, with_hit_metrics
from heatfeat.operators.frames import create_local_df
from heatfeat.sources.storage import SharedPath
from tests.compare import fetch_sql_rows


@pytest.mark.parametrize("shop", ["large_shop", "awkward_shop", "empty_shop"])
def test_labelled_heats_are_assigned_to_balanced_folds(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    labelled_sql = "SELECT DISTINCT nplv FROM target_train WHERE nplv <> 511135 AND tst + c IS NOT NULL"
    heats = [nplv for (nplv,) in fetch_sql_rows(labelled_sql, data_dir)]
    rows = queries.assign_folds(spark, data_dir).collect()
    assert sorted(row.nplv for row in rows) == sorted(heats)
    assert Counter(row.fold for row in rows) == Counter(
        i % 5 for i in range(len(heats))
    )


def test_folds_are_pseudorandom_and_depend_only_on_heats_and_seed(spark):
    heats_df = spark.range(20_003).toDF("nplv")
    folds = sorted(assign_folds(heats_df).collect())
    assert (
        sorted(assign_folds(heats_df.union(heats_df).repartition(7)).collect()) == folds
    )
    assert sorted(assign_folds(heats_df, seed=1).collect()) != folds
    same_fold_pairs = sum(left.fold == right.fold for left, right in pairwise(folds))
    assert same_fold_pairs / len(folds) == pytest.approx(0.2, abs=0.02)


def test_error_at_tolerance_or_missing_prediction_counts_as_miss(spark):
    predictions = [(1619.9, 0.0199), (1620.0, 0.02), (None, 0.0), (float("nan"), None)]
    schema = "tst double, c double, pred_tst double, pred_c double"
    scored_df = create_local_df(
        spark, [(1600.0, 0.0, *prediction) for prediction in predictions], schema
    )
    hits = with_hit_metrics(scored_df).select("tst_hit", "c_hit").collect()
    assert hits == [(True, True), (False, False), (False, True), (False, False)]
    assert HitRateEvaluator().evaluate(scored_df) == 3 / 8
