"""Helpers for evaluating predictions against held-out labels."""

import math
from collections.abc import Sequence
from statistics import mean

from pyspark.sql import Row
from heatfeat.schemas import LABELS
from tests.compare import fetch_sql_rows


def read_labels(data_dir: str) -> dict[int, dict[str, float]]:
    """Return the labels of every heat eligible for training."""
    query = """
        SELECT nplv, avg(tst), avg(c) FROM target_train
        WHERE nplv <> 511135 AND tst + c IS NOT NULL GROUP BY nplv"""
    return {
        nplv: dict(zip(LABELS, values))
        for nplv, *values in fetch_sql_rows(query, data_dir)
    }


def read_test_heats(data_dir: str) -> list[int]:
    """Return the IDs of the test heats that a submission must include."""
    query = "SELECT DISTINCT nplv FROM sample_submission WHERE nplv <> 511135"
    return [nplv for (nplv,) in fetch_sql_rows(query, data_dir)]


def assert_valid_predictions(
    predictions: Sequence[Row], expected_heats: Sequence[int]
) -> None:
    """Assert exactly one row per expected heat, no other rows, and finite values for both labels."""
    assert sorted(row.nplv for row in predictions) == sorted(expected_heats)
    assert all(math.isfinite(row[label]) for row in predictions for label in LABELS)


def assert_beats_mean_baseline(predictions: Sequence[Row], labels_dir: str) -> None:
    """Assert that each label's MAE is more than 25% below that of always predicting the mean."""
    labels = read_labels(labels_dir)
    eval_rows = [row for row in predictions if row.nplv in labels]
    for label in LABELS:
        label_mean = mean(heat_labels[label] for heat_labels in labels.values())
        mae = mean(abs(row[label] - labels[row.nplv][label]) for row in eval_rows)
        assert mae < 0.75 * mean(
            abs(label_mean - labels[row.nplv][label]) for row in eval_rows
        )
