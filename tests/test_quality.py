"""Tests for schema validation, data quality checks and sketch accuracy against exact results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from heatfeat.features.plain_sql import BLOW_SAMPLES
from heatfeat.features.queries import approx_blow_percentiles
from heatfeat.quality import queries
from heatfeat.quality.sensors import PERCENTILES, SENSOR_CHANNELS, with_merge_group
from heatfeat.schemas import SchemaError
from heatfeat.settings import overridden
from heatfeat.shop import BLOW
from tests.compare import connect, fetch_sql_rows
from tests.tables import append_rows, at, write_tables

CHANNEL_VALUES = f"gas UNPIVOT (x FOR channel IN ({', '.join(SENSOR_CHANNELS)}))"


@pytest.fixture(scope="module")
def scattered_shop(large_shop, tmp_path_factory):
    """Copy four tables from ``large_shop``, splitting each into about 50 Parquet files."""
    folder = write_tables(tmp_path_factory.mktemp("scattered"))
    with connect(large_shop) as connection:
        for name in ("gas", "produv", "plavki", "chronom"):
            table = pa.table(connection.sql(f"FROM {name}"))
            for start in range(0, len(table), size := len(table) // 50):
                pq.write_table(
                    table.slice(start, size), f"{folder}/{name}.parquet/{start}.parquet"
                )
    return folder


@pytest.fixture(params=["scattered_shop", "awkward_shop", "empty_shop"])
def data_dir(spark, request):
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        yield request.getfixturevalue(request.param)


def fetch_values_by_key(sql, data_dir):
    return {tuple(key): value for *key, value in fetch_sql_rows(sql, data_dir)}


def assert_near_rank(estimate, sorted_values, quantile, tolerance):
    min_rank = max(1, math.floor((quantile - tolerance) * len(sorted_values)))
    max_rank = min(
        len(sorted_values), math.ceil((quantile + tolerance) * len(sorted_values)) + 1
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ({"nplv": [1], "vdl": [1], "nml": ["x"]}, "ves is missing"),
        ({"nplv": [1.0], "vdl": [1], "nml": ["x"], "ves": [1.0]}, "nplv is double"),
        (
            {"nplv": [1], "vdl": [1], "nml": pa.nulls(1, pa.string()), "ves": [1.0]},
            "lom.nml",
        ),
    ],
)
def test_schema_violation_fails_validation(spark, tmp_path, columns, complaint):
    write_tables(tmp_path)
    (file,) = (tmp_path / "lom.parquet").iterdir()
    pq.write_table(pa.table({**columns, "dataset": ["train"]}), file)
    with pytest.raises(SchemaError, match=complaint):
        queries.validate_tables(spark, str(tmp_path))


def test_near_miss_names_map_to_canonical_names(spark, tmp_path):
    # Synthetic misspellings: a Latin "p", a Cyrillic "О", a leading space and a hyphen.
    operations = [
        "Пpодувка",
        "Продувка",
        "Продувка 2",
        "Отсутствие О2",
        " Ожидание крана",
    ]
    data_dir = write_tables(
        tmp_path,
        chronom=[{"nop": name} for name in operations],
        sip=[{"nmsyp": "ИЗВ-ЦОИ"}] * 2,
    )
    rows = queries.near_miss_names(spark, data_dir).collect()
    assert {row.logged_name: (row.resembles, row.row_count) for row in rows} == {
        "Пpодувка": ("Продувка", 1),
        "Отсутствие О2": ("Отсутствие O2", 1),
        " Ожидание крана": ("Ожидание", 1),
        "ИЗВ-ЦОИ": ("изв_ЦОИ", 2),
    }


def test_gas_outages_include_all_gaps_between_heat_start_and_end(spark, tmp_path):
    offsets_by_heat = {
        1: range(0, 1000, 90),
        2: [0, 30, 50],
        3: [*range(0, 801, 50), 1200],
        4: [400],
        5: [-500, 1000],
        6: [0, 200, 280, 980],
        7: [500],
        8: [],
    }
    data_dir = write_tables(
        tmp_path,
        plavki=[
            {
                "nplv": n,
                "plavka_vr_nach": at(0) if n < 7 else None,
                "plavka_vr_kon": at(1000),
            }
            for n in offsets_by_heat
        ],
        gas=[
            {"nplv": n, "gas_time": at(second)}
            for n in offsets_by_heat
            for second in offsets_by_heat[n]
        ],
    )
    assert {
        row.nplv: row[2:] for row in queries.gas_outages(spark, data_dir).collect()
    } == {
        2: (1, 950, 950, 0.95),
        3: (1, 200, 200, 0.2),
        4: (2, 600, 1000, 1),
        5: (1, 1000, 1000, 1),
        6: (2, 700, 900, 0.9),
        7: (1, 500, 500, 1),
        8: (1, None, None, 1),
    }


def test_heat_with_many_blows_does_not_affect_other_estimates(spark, tmp_path):
    blow = {"nop": BLOW, "vr_nach": at(0), "vr_kon": at(9)}
    data_dir = write_tables(
        tmp_path,
        plavki=[{"nplv": n, "plavka_vr_kon": at(9)} for n in (1, 2)],
        gas=[
            {"nplv": n, "gas_time": at(t), "t": float(t)}
            for n in (1, 2)
            for t in (1, 2, 4)
        ],
        chronom=[blow],
    )
    before = approx_blow_percentiles(spark, data_dir).collect()
    append_rows(data_dir, "chronom", [blow | {"nplv": 2}] * 100)
    after = sorted(approx_blow_percentiles(spark, data_dir).collect())
    assert after == [*before, ("train", 2, 300, 1.0, 4.0)]


def test_merge_groups_limit_sketches_merged_per_task(spark):
    groups = (
        with_merge_group(spark.range(0, 100, 1, 100))
        .groupBy("merge_group")
        .count()
        .collect()
    )
    assert len(groups) <= 11 and max(task_count for _, task_count in groups) <= 10


def test_blow_percentiles_are_within_rank_error_tolerance(
    spark, data_dir, either_route
):
    exact_sql = (
        f"SELECT dataset, nplv, list(t ORDER BY t) FROM ({BLOW_SAMPLES}) GROUP BY ALL"
    )
    exact = fetch_values_by_key(exact_sql, data_dir)
    rows = approx_blow_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        assert row.samples == len(exact[row[:2]])
        assert_near_rank(row.p10, exact[row[:2]], 0.1, 0.01)
        assert_near_rank(row.p90, exact[row[:2]], 0.9, 0.01)


def test_gas_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    exact_sql = f"SELECT dataset, channel, list_sort(list(x)) FROM {CHANNEL_VALUES} GROUP BY ALL"
    exact = fetch_values_by_key(exact_sql, data_dir)
    rows = queries.approx_gas_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, pct) for key in exact for pct in PERCENTILES
    )
    for row in rows:
        assert row.samples == len(exact[row[:2]])
        assert_near_rank(row.estimate, exact[row[:2]], row.pct / 100, 0.001)


def test_approx_distinct_counts_are_within_ten_percent(spark, data_dir):
    exact_sql = f"""
        SELECT gas_time::DATE, channel, [count(*), count(DISTINCT x)] FROM {CHANNEL_VALUES}
        WHERE gas_time IS NOT NULL GROUP BY ALL"""
    exact = fetch_values_by_key(exact_sql, data_dir)
    rows = queries.approx_distinct_readings(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        samples, distinct = exact[row[:2]]
        assert (row.samples, row.distinct_values) == (
            samples,
            pytest.approx(distinct, rel=0.1),
        )


def test_heavy_hitters_include_all_frequent_heats_and_exclude_rare_heats(
    spark, data_dir
):
    rows = queries.approx_heavy_heats(spark, data_dir).collect()
    for table in ("gas", "produv"):
        exact = fetch_values_by_key(
            f"SELECT dataset, nplv, count(*) FROM {table} GROUP BY ALL", data_dir
        )
        total = sum(exact.values())
        heavy_hitters = {
            (row.dataset, row.nplv): row for row in rows if row.table_name == table
        }
        assert heavy_hitters.keys() >= {
            heat for heat, count in exact.items() if count >= total / 100
        }
        for heat, row in heavy_hitters.items():
            assert row.total_rows == total
            assert exact[heat] >= total / 200 >= abs(row.estimated_rows - exact[heat])
