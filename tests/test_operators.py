"""Tests that skew-aware operators match brute-force results and balance hot keys."""

from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatfeat import settings
from heatfeat.operators import skew
from heatfeat.operators.asof import asof_join
from heatfeat.operators.frames import choose_join_hint, create_local_df
from heatfeat.operators.intervals import Intervals, Tally, flatten
from heatfeat.operators.percentiles import lower_median, percentile, rank_values
from heatfeat.operators.running import with_row_number, with_running_aggregates
from heatfeat.operators.skew import HotKeys, lookup_join, many_to_many_join
from tests.compare import assert_same_rows
from tests.tables import at

# Key 0 gets half of the rows to simulate skew. Null keys are included too.
KEYS = [0, 0, 0, 0, 1, 2, 3, None]


@pytest.fixture
def random():
    return Random(7)


def random_timestamp(rng):
    return rng.choices([at(rng.randrange(30)), at(-1e9), None], [20, 1, 1])[0]


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, random, either_route, how):
    df = create_local_df(
        spark, [(random.choice(KEYS), n % 3) for n in range(200)], "k int, x int"
    )
    lookup_df = create_local_df(
        spark, [(0, 1), (0, 2), (2, 3), (9, 4), (None, 5)], "k int, y int"
    )
    result_df = lookup_join(df, lookup_df, ["k"], how)
    assert_same_rows(result_df.collect(), df.join(lookup_df, "k", how).collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_handles_hot_keys_on_both_sides(spark, strained, how):
    left_df = create_local_df(
        spark, [(k, n) for n, k in enumerate([0] * 30 + [1, 2, 5])], "k int, x int"
    )
    right_df = create_local_df(
        spark, [(k, 7) for k in [0] * 9 + [1] * 40 + [2, None]], "k int, y int"
    )
    result_df = many_to_many_join(left_df, right_df, ["k"], how)
    assert_same_rows(result_df.collect(), left_df.join(right_df, "k", how).collect())


def test_join_hint_depends_on_lookup_size(spark):
    with settings.overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": 1_000}):
        hints = [
            choose_join_hint(spark.range(row_count)) for row_count in (100, 300, 10_000)
        ]
    assert hints == ["broadcast", "shuffle_hash", None]


def test_key_within_per_core_row_share_is_not_hot(spark, strained):
    cores = spark.sparkContext.defaultParallelism
    assert not HotKeys(spark.range(20 * cores).selectExpr("id DIV 10 AS k"), ["k"])
    assert HotKeys(spark.range(2_000 * cores).selectExpr("id DIV 1000 AS k"), ["k"])


class TestCopiesOfOneRowAreSpreadOverTasks:
    @pytest.fixture
    def copies(self, spark, strained):
        with settings.overridden(spark, {"spark.sql.shuffle.partitions": 16}):
            yield spark.range(0, 30_000, 1, 48).selectExpr(
                "IF(id % 2 = 0, 0, id) AS k", "1 AS x"
            )

    def test_lookup_join_balances_partitions(self, spark, copies):
        lookup_df = spark.range(30_000).groupBy(F.col("id").alias("k")).count()
        assert largest_partition_fraction(copies.join(lookup_df, "k")) > 0.5
        assert largest_partition_fraction(lookup_join(copies, lookup_df, ["k"])) < 0.2

    def test_row_number_balances_partitions(self, copies):
        numbered_df = with_row_number(copies, ["k"], ["x"]).where("row_no > 0")
        assert largest_partition_fraction(numbered_df) < 0.2
        assert numbered_df.where("k = 0").select("row_no").distinct().count() == 15_000


@pytest.mark.parametrize("listed_keys", [skew.MAX_HOT_KEYS, 2])
def test_running_aggregates_respect_sort_order(
    spark, random, either_route, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", listed_keys)
    rows = [(random.choice(KEYS), n, random.randrange(-5, 99)) for n in range(150)]
    expected = []
    for key, position, value in rows:
        preceding = [x for k, _, x in rows[:position] if k == key]
        total = sum(x for k, _, x in rows if k == key)
        expected.append(
            (key, position, value, sum(preceding), total, max(preceding, default=None))
        )
    df = create_local_df(
        spark, random.sample(rows, len(rows)), "k int, place int, x int"
    )
    result_df = with_running_aggregates(df, ["k"], ["place"], sums=["x"], maxima=["x"])
    assert_same_rows(result_df.collect(), expected)


def test_weighted_percentiles_match_percentiles_of_repeated_values(
    spark, random, either_route
):
    rows = [
        (random.choice(KEYS), random.randrange(90) / 4, n % 3 + 1) for n in range(150)
    ]
    rows += [(7, 1.0, 1), (7, 2.0, 1), (7, 4.0, 1), (8, 5.0, 1), (8, None, 4)]
    expected = []
    for key in {*KEYS, 7, 8}:
        values = sorted(
            x for k, x, n in rows for _ in range(n) if k == key and x is not None
        )
        quantiles = np.quantile(values, [0, 0.1, 0.9, 1]).tolist()
        expected.append((key, *quantiles, values[(len(values) - 1) // 2]))
    ranked_df = rank_values(
        create_local_df(spark, rows, "k int, x double, weight bigint"), ["k"], "x"
    )
    agg_exprs = [percentile("x", fraction) for fraction in (0, 0.1, 0.9, 1)]
    assert_same_rows(
        ranked_df.groupBy("k").agg(*agg_exprs, lower_median("x")).collect(), expected
    )


def test_asof_join_selects_latest_reading_within_tolerance(spark, random, either_route):
    points = [(random.choice(KEYS[:-1]), random_timestamp(random)) for _ in range(120)]
    readings = [
        (random.choice(KEYS[:-1]), random_timestamp(random), n % 7) for n in range(60)
    ]
    tolerance = timedelta(seconds=2)

    def get_latest_reading(key, time):
        candidates = [
            (t, x) for k, t, x in readings if k == key and t and time and t <= time
        ]
        return max(
            (row for row in candidates if time - row[0] <= tolerance),
            default=(None, None),
        )

    result_df = asof_join(
        create_local_df(spark, points, "k int, asked timestamp_ntz"),
        create_local_df(spark, readings, "k int, taken timestamp_ntz, x int"),
        ["k"],
        point_time="asked",
        reading_time="taken",
        tolerance=tolerance,
    )
    assert_same_rows(
        result_df.collect(), [(*point, *get_latest_reading(*point)) for point in points]
    )


class TestIntervals:
    @pytest.fixture(autouse=True)
    def rows(self, spark, random, either_route):
        self.points = [
            (random.choice(KEYS[:-1]), random_timestamp(random)) for _ in range(80)
        ]
        keys = random.choices(KEYS[:-2], k=40)
        interval_rows = [
            (key, random_timestamp(random), random_timestamp(random)) for key in keys
        ]
        self.valid = [(key, a, b) for key, a, b in interval_rows if a and b and a <= b]
        self.frame = create_local_df(spark, self.points, "k int, taken timestamp_ntz")
        intervals_df = create_local_df(
            spark, interval_rows, "k int, a timestamp_ntz, b timestamp_ntz"
        )
        self.intervals = Intervals.of(intervals_df, ["k"], "a", "b", keep=["a", "b"])

    def containing(self, key, time):
        return [
            (a, b) for k, a, b in self.valid if k == key and time and a <= time <= b
        ]

    def test_left_match_keeps_unmatched_points(self):
        no_match = [(None, None)]
        expected = [
            (*point, *bounds)
            for point in self.points
            for bounds in self.containing(*point) or no_match
        ]
        assert_same_rows(
            self.intervals.match(self.frame, "taken", "left").collect(), expected
        )

    def test_flatten_weights_points_by_interval_combination_count(self):
        weighted_points = [
            (*point, len(self.containing(*point)) ** 2) for point in self.points
        ]
        result_df = flatten(self.intervals, self.intervals).match(self.frame, "taken")
        assert_same_rows(
            result_df.collect(), [row for row in weighted_points if row[-1]]
        )

    def test_count_overlaps_includes_shared_endpoints(self):
        interval_counts = Counter(key for key, _, _ in self.valid)
        overlap_counts = Counter(
            key
            for (key, a, b), (other_key, c, d) in combinations(self.valid, 2)
            if key == other_key and a <= d and c <= b
        )
        expected = [
            (key, count, overlap_counts[key]) for key, count in interval_counts.items()
        ]
        assert_same_rows(self.intervals.count_overlaps().collect(), expected)


def test_counts_billions_of_matches_for_one_key_without_materializing_pairs(spark):
    size = 100_000
    timestamp_sql = (
        "TIMESTAMP_NTZ '2023-01-01 00:00:00' + make_dt_interval(0, 0, 0, {})"
    )
    points_df = spark.range(size).selectExpr(
        "0 AS k", f"{timestamp_sql.format('id')} AS taken"
    )
    intervals_df = spark.range(size).selectExpr("0 AS k", "id")
    nested = Intervals.of(
        intervals_df, ["k"], timestamp_sql.format("id"), timestamp_sql.format(size)
    )
    totals = (
        Tally.of(nested)
        .count(points_df, "taken")
        .agg(F.count("*"), F.sum("weight"))
        .first()
    )
    assert tuple(totals) == (size, size * (size + 1) // 2)
