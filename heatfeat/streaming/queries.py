"""Streaming jobs over a data directory whose tables grow as new files arrive.

Each job processes the available data and returns its output table. It checkpoints to ``out_dir``,
which defaults to a new directory on shared storage. Restarting with the same ``out_dir`` processes
only new files. If ``every`` sets a trigger interval, the job runs until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from heatfeat.features.additions import addition_features
from heatfeat.features.gas import gas_features
from heatfeat.features.operations import operation_features
from heatfeat.features.table import training_table
from heatfeat.models.boosting import HeatModels
from heatfeat.schemas import HEAT_COLUMNS
from heatfeat.shop import Job, Shop
from heatfeat.sources.lake import Lake
from heatfeat.streaming.deliveries import watch_deliveries
from heatfeat.streaming.gas import (
    WINDOW_KEY,
    collect_blow_samples,
    aggregate_gas_windows,
)
from heatfeat.streaming.hot_heats import HotHeatTracker
from heatfeat.streaming.lance import track_sessions
from heatfeat.streaming.runs import StreamRun, read_stream
from heatfeat.streaming.scoring import score_requests


def stream_gas_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each heat's 32 gas features from the sample stream."""
    return _run_streaming_extractor(
        gas_features, "gas", data_dir, StreamRun.at(spark, out_dir, every)
    )


def stream_operation_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each target heat's 11 operation features from the operation log."""
    run = StreamRun.at(spark, out_dir, every)
    return _run_streaming_extractor(operation_features, "chronom", data_dir, run)


def stream_addition_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each heat's 18 addition features from out-of-order addition events."""
    return _run_streaming_extractor(
        addition_features, "sip", data_dir, StreamRun.at(spark, out_dir, every)
    )


def _run_streaming_extractor(
    extractor: Job, entity: str, data_dir: str, run: StreamRun
) -> DataFrame:
    """Run a batch extractor unchanged, with ``entity`` as a stream and the other tables static.

    A running query's plan cannot change. When a heat becomes a hot key, the query restarts with a
    new plan that splits that heat and reads the latest contents of the static tables.
    """
    spark = run.folder.spark
    tracker = HotHeatTracker(data_dir, entity, run.folder / "hot_heats")
    while True:
        stream_df = read_stream(spark, data_dir, entity)
        hot_keys = tracker.hot_heats()
        streaming_shop = Shop.from_folder(spark, data_dir).replacing(
            entity, stream_df, hot_keys
        )
        features_df = run.upsert(
            extractor(streaming_shop), HEAT_COLUMNS, until=tracker.look
        )
        if not tracker.has_news:
            return features_df


def stream_gas_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the gas stream and aggregate it into five-minute windows per heat."""
    windows = aggregate_gas_windows(read_stream(spark, data_dir, "gas"))
    return StreamRun.at(spark, out_dir, every).upsert(windows, WINDOW_KEY)


def stream_blow_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join gas samples to the blows that contain them, even though blows are logged later."""
    samples, operations = (
        read_stream(spark, data_dir, entity) for entity in ("gas", "chronom")
    )
    return collect_blow_samples(
        samples, operations, StreamRun.at(spark, out_dir, every)
    )


def stream_lance_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect blows as sessions of continuous oxygen flow in the lance stream."""
    readings = read_stream(spark, data_dir, "produv")
    return track_sessions(readings, StreamRun.at(spark, out_dir, every))


def stream_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load each arriving CSV file into its table exactly once; return the totals per table."""
    run = StreamRun.at(spark, out_dir, every)
    return watch_deliveries(data_dir, Lake.at(run.folder / "lake"), run)
