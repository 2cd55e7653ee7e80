"""Tests for comparing candidate models, feature sets and individual features on held-out heats."""

from statistics import mean

import pytest

from heatfeat.features.templates import SqlExtractor
from heatfeat.models import queries
from heatfeat.models.boosting import TreeSettings


def test_lance_and_scrap_features_reduce_temperature_mae(spark, large_shop):
    stump_settings = TreeSettings(depth=1, step_size=0.3, trees=30)
    rows = queries.evaluate_added_features(
        spark, large_shop, settings=stump_settings
    ).collect()
    feature_sets = (("base", 84), ("extended", 99))
    assert sorted(row[:3] for row in rows) == [
        (name, fold, n) for name, n in feature_sets for fold in range(5)
    ]
    base_mae, extended_mae = (
        mean(row.tst_mae for row in rows if row[0] == name) for name, _ in feature_sets
    )
    assert extended_mae < base_mae


@pytest.mark.parametrize(
    "template, complaint",
    [
        ("SELECT nplv, ves AS load FROM lom_{mode}", "repeats heat"),
        ("SELECT DISTINCT nplv, 1D AS si FROM lom_{mode}", "used twice"),
    ],
)
def test_rejects_extractor_with_duplicate_heats_or_feature_names(
    spark, awkward_shop, template, complaint
):
    with pytest.raises(ValueError, match=complaint):
        queries.evaluate_added_features(spark, awkward_shop, [SqlExtractor(template)])
