"""Streams end up with the same table whatever their batches, stops and restarts."""

import os
import threading
import time
from contextlib import contextmanager

import pytest

from heatfeat.evaluation.metrics import daily_hit_rate
from heatfeat.features import plain_sql as features_sql
from heatfeat.ingest.plain_sql import TABLE_TOTALS
from heatfeat.schemas import EVENT_TIME_COLUMNS
from heatfeat.shop import BLOW, Shop
from heatfeat.sources.storage import SharedPath
from heatfeat.streaming import plain_sql, queries
from heatfeat.streaming.hot_heats import HotHeatTracker
from heatfeat.streaming.monitoring import monitor_hit_rate
from heatfeat.streaming.runs import StreamRun, read_stream
from tests.awkward import generate_edge_case_files, generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import stopped_at
from tests.tables import append_rows, at, to_line_rows, write_files, write_tables

# For each stream that upserts: the log that it reads, and what its table must hold.
UPSERT_QUERIES = {
    queries.stream_gas_features: ("gas", features_sql.GAS_FEATURES),
    queries.stream_operation_features: ("chronom", features_sql.OPERATION_FEATURES),
    queries.stream_addition_features: ("sip", features_sql.ADDITION_FEATURES),
    queries.stream_gas_windows: ("gas", plain_sql.GAS_WINDOWS),
    queries.stream_lance_sessions: ("produv", plain_sql.LANCE_SESSIONS),
}


@pytest.mark.parametrize("stream", UPSERT_QUERIES, ids=lambda job: job.__name__)
def test_a_batch_that_is_stopped_before_or_after_its_write_counts_once(
    spark, tmp_path, stream
):
    log, stated = UPSERT_QUERIES[stream]
    tables = generate_edge_case_tables(seed=3)
    data_dir = write_tables(tmp_path / "data", **{**tables, log: tables[log][::3]})

    def run():
        return stream(spark, data_dir, str(tmp_path / "out"))

    with stopped_at(lambda path: path.endswith("0-changes")):
        run()
    append_rows(data_dir, log, tables[log][1::3])
    with stopped_at(lambda path: path.endswith("1-changes"), after=True):
        run()
    append_rows(data_dir, log, tables[log][2::3])
    assert_matches_sql(run(), stated, data_dir)


@pytest.mark.parametrize(
    "stream", list(UPSERT_QUERIES)[:3], ids=lambda job: job.__name__
)
def test_a_stream_resumes_after_a_new_heat_got_a_hundred_records(
    spark, tmp_path, stream
):
    log, stated = UPSERT_QUERIES[stream]
    data_dir = write_tables(tmp_path / "data", **generate_edge_case_tables(seed=3))
    stream(spark, data_dir, str(tmp_path / "out"))
    append_rows(
        data_dir, "plavki", [{"nplv": 99, "plavka_vr_kon": at(n)} for n in range(100)]
    )
    append_rows(data_dir, "target_train", [{"nplv": 99}])
    append_rows(
        data_dir,
        log,
        [{"nplv": n, EVENT_TIME_COLUMNS[log]: at(50)} for n in range(100)],
    )
    assert_matches_sql(stream(spark, data_dir, str(tmp_path / "out")), stated, data_dir)


def test_samples_meet_their_blows_whichever_arrives_first(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    tables["chronom"].append({"nop": BLOW, "vr_nach": at(-3e8), "vr_kon": at(600)})
    data_dir = write_tables(tmp_path / "data")
    for arrivals in ({"gas": 0}, {"chronom": 0}, {"gas": 1, "chronom": 1}, {}):
        for log, half in arrivals.items():
            append_rows(data_dir, log, tables[log][half::2])
        table = queries.stream_blow_samples(spark, data_dir, str(tmp_path / "out"))
        assert_matches_sql(table, plain_sql.SAMPLES_IN_BLOWS, data_dir)


def test_a_late_reading_joins_two_sessions(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")

    def sessions_after(*seconds):
        append_rows(data_dir, "produv", [{"sec": at(it), "ras": 1.0} for it in seconds])
        table = queries.stream_lance_sessions(spark, data_dir, str(tmp_path / "out"))
        return sorted(
            table.select("session_start", "session_end", "readings").collect()
        )

    last = (at(180.5), at(180.5), 1)
    assert sessions_after(0, 120, 180.5) == [
        (at(0), at(0), 1),
        (at(120), at(120), 1),
        last,
    ]
    assert sessions_after(60) == [(at(0), at(120), 3), last]


def test_arriving_files_are_loaded_once(spark, tmp_path):
    files = generate_edge_case_files(seed=3)
    folder = tmp_path / "deliveries"
    paths = list(files)

    def run():
        return queries.stream_csv_load(spark, str(folder), str(tmp_path / "out"))

    write_files(folder, {path: files[path] for path in paths[::2]})
    with stopped_at(lambda path: "/csv_quarantine/" in path):
        run()
    write_files(folder, {path: files[path] for path in paths[1::2]})
    as_table = write_tables(tmp_path / "table", csv_lines=to_line_rows(files))
    assert_matches_sql(run(), TABLE_TOTALS, as_table)


def test_the_monitored_hit_rate_is_that_of_all_results_so_far(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    data_dir = write_tables(tmp_path / "data", plavki=tables["plavki"])
    predictions = spark.range(12).selectExpr("id AS nplv", "1610D AS tst", "0.04D AS c")
    run = StreamRun.at(spark, str(tmp_path / "out"))
    for half in range(2):
        append_rows(data_dir, "target_train", tables["target_train"][half::2])
        shop = Shop.from_folder(spark, data_dir)
        results = read_stream(spark, data_dir, "target_train")
        monitored = monitor_hit_rate(results, predictions, shop, run)
        assert_same_rows(
            monitored.collect(), daily_hit_rate(shop, predictions).collect()
        )


@contextmanager
def watching(stream, spark, data_dir, out_dir):
    """Keep a stream running, and give a function that waits for a batch and a condition."""

    def wait_for_batch(number, also=lambda: True):
        deadline = time.monotonic() + 120
        while not (
            (out_dir / "progress" / "commits" / str(number)).exists() and also()
        ):
            assert time.monotonic() < deadline and watcher.is_alive()
            time.sleep(0.1)

    watcher = threading.Thread(
        target=stream, args=(spark, data_dir, str(out_dir), "1 second")
    )
    watcher.start()
    try:
        yield wait_for_batch
    finally:
        while watcher.is_alive():
            for query in spark.streams.active:
                query.stop()
            watcher.join(0.1)


def test_a_stream_with_an_interval_keeps_watching(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", gas=[{"gas_time": at(0)}])
    out_dir = tmp_path / "out"
    with watching(
        queries.stream_gas_windows, spark, data_dir, out_dir
    ) as wait_for_batch:
        wait_for_batch(0)
        append_rows(data_dir, "gas", [{"gas_time": at(0)}, {"gas_time": at(1)}])
        wait_for_batch(1)
    windows = queries.stream_gas_windows(spark, data_dir, str(out_dir))
    assert [row.samples for row in windows.collect()] == [2]


def test_a_running_stream_splits_a_heat_that_turns_hot(spark, strained, tmp_path):
    records = [{"nplv": heat, "plavka_vr_kon": at(150)} for heat in (1, 7)]
    samples = [{"nplv": heat, "gas_time": at(0)} for heat in (1, 7)]
    data_dir = write_tables(tmp_path / "data", plavki=records, gas=samples)
    flood = [
        {"nplv": 7, "gas_time": at(second), "t": float(second)} for second in range(200)
    ]

    def is_split():
        return any(
            "_slice" in it._jsq.explainInternal(False) for it in spark.streams.active
        )

    with watching(
        queries.stream_gas_features, spark, data_dir, tmp_path / "out"
    ) as wait_for_batch:
        wait_for_batch(0)
        assert not is_split()
        (first,) = spark.streams.active
        append_rows(data_dir, "gas", flood)
        wait_for_batch(0, lambda: not first.isActive)
        append_rows(data_dir, "gas", flood)
        wait_for_batch(2, is_split)
    table = queries.stream_gas_features(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(table, features_sql.GAS_FEATURES, data_dir)


def test_a_restart_remembers_hot_heats_and_opens_no_file_again(
    spark, strained, tmp_path
):
    data_dir = write_tables(tmp_path / "data", gas=[{"nplv": 7}] * 200)

    def hot_heats():
        return (
            HotHeatTracker(data_dir, "gas", SharedPath(spark, tmp_path / "hot"))
            .hot_heats()
            .sizes
        )

    assert hot_heats() == {7: 200}
    for file in (tmp_path / "data" / "gas.parquet").iterdir():
        # Made-up damage, on which any reader would fail.
        file.write_bytes(b"no longer Parquet")
        os.utime(file, (1, 1))
    append_rows(data_dir, "gas", [{"nplv": 8}] * 300 + [{"nplv": 9}])
    assert hot_heats() == hot_heats() == {7: 200, 8: 300}
