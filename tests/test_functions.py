"""Test durations, statistics and SQL literals against hand-computed or exact values."""

import statistics
from datetime import datetime, timedelta

import pytest

from heatfeat.functions.durations import (
    duration_components,
    whole_minutes,
    whole_seconds,
)
from heatfeat.functions.literals import sql_text
from heatfeat.functions.statistics import Statistics, correlation
from heatfeat.operators.frames import create_local_df
from tests.tables import START_TIME

DURATION_CASES = {
    timedelta(seconds=2.5): (0, 2, 0, 0, 0, 2.5),
    timedelta(seconds=3.5): (0, 4, 0, 0, 0, 3.5),
    timedelta(seconds=2.500001): (0, 3, 0, 0, 0, 2.500001),
    timedelta(seconds=59.999999): (0, 60, 0, 0, 0, 59.999999),
    timedelta(hours=2): (120, 7200, 0, 2, 0, 0.0),
    timedelta(days=1, hours=3, minutes=4, seconds=59.9): (1624, 97500, 1, 3, 4, 59.9),
    timedelta(days=2_000_000, seconds=0.5): (
        2_880_000_000,
        172_800_000_000,
        2_000_000,
        0,
        0,
        0.5,
    ),
}


def lengths(
    spark, intervals: list[tuple[datetime | None, datetime | None]]
) -> list[tuple]:
    df = create_local_df(spark, intervals, "a timestamp_ntz, b timestamp_ntz")
    duration_cols = [
        whole_minutes("a", "b"),
        whole_seconds("a", "b"),
        *duration_components("a", "b"),
    ]
    return df.select(*duration_cols).collect()


def test_wall_clock_minutes_truncate_and_seconds_round_half_even(spark):
    assert lengths(
        spark, [(START_TIME, START_TIME + delta) for delta in DURATION_CASES]
    ) == list(DURATION_CASES.values())


def test_swapping_timestamps_negates_durations(spark):
    negated = [tuple(-part for part in parts) for parts in DURATION_CASES.values()]
    assert (
        lengths(spark, [(START_TIME + delta, START_TIME) for delta in DURATION_CASES])
        == negated
    )


def test_null_timestamp_returns_null_duration(spark):
    assert lengths(spark, [(None, START_TIME), (START_TIME, None)]) == [(None,) * 6] * 2


def summarise(spark, weights: dict[float | None, int], weighted: bool) -> tuple:
    if weighted:
        df = create_local_df(spark, weights.items(), "x double, weight bigint")
    else:
        df = create_local_df(
            spark, [[x] for x, n in weights.items() for _ in range(n)], "x double"
        )
    stats = Statistics.of(df)
    aggregations = [stats.count("x"), stats.sum("x"), stats.mean("x"), stats.std("x")]
    return tuple(df.repartition(3).agg(*aggregations).first())


@pytest.mark.parametrize("weighted", [False, True])
class TestStatistics:
    def test_numerically_stable_with_large_mean_and_small_variance(
        self, spark, weighted
    ):
        weights = {2e8 + step / 8: step % 4 + 1 for step in range(30)}
        values = [x for x, weight in weights.items() for _ in range(weight)]
        expected = (
            len(values),
            sum(values),
            statistics.mean(values),
            statistics.stdev(values),
        )
        assert summarise(spark, weights | {None: 2}, weighted) == pytest.approx(
            expected, rel=1e-7
        )

    def test_constant_column_has_exact_mean_and_zero_stddev(self, spark, weighted):
        assert summarise(spark, {0.1: 57}, weighted)[2:] == (0.1, 0.0)

    def test_single_value_has_null_stddev(self, spark, weighted):
        assert summarise(spark, {9.0: 1}, weighted) == (1, 9.0, 9.0, None)

    def test_nulls_are_ignored(self, spark, weighted):
        assert summarise(spark, {None: 3}, weighted) == (0, 0.0, None, None)


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    values = [(1.0, 2.0, 0.1), (2.0, 1.0, 0.1), (4.0, 7.0, 0.1), (None, 90.0, 5.0)]
    df = create_local_df(spark, values, "x double, y double, frozen double")
    actual = df.agg(correlation("x", "y"), correlation("x", "frozen")).first()
    assert tuple(actual) == (
        pytest.approx(statistics.correlation([1, 2, 4], [2, 1, 7])),
        None,
    )


def test_strings_round_trip_as_sql_literals(spark):
    texts = [
        "",
        "it's",
        "''",
        "back\\slash\\",
        "\\u0041",
        "${env:HOME}",
        "a\nb",
        "100\\%",
        "😀;--",
    ]
    assert list(spark.range(1).selectExpr(*map(sql_text, texts)).first()) == texts
