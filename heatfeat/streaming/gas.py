"""Streaming aggregations and joins over off-gas samples.

Samples and log entries can arrive days late and must not be dropped, so no watermark is set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.operators.frames import union_all
from heatfeat.operators.intervals import Intervals
from heatfeat.operators.pruning import build_range_filter
from heatfeat.schemas import ENTITY_SCHEMAS, HEAT_COLUMNS, HEAT_KEY
from heatfeat.shop import BLOW
from heatfeat.streaming.runs import BatchLog, StreamRun

WINDOW_KEY = (*HEAT_COLUMNS, "window_start")

_SAMPLE_COLUMNS = (*HEAT_COLUMNS, "gas_time", "t", "co", "co2")
_INTERVAL_COLUMNS = ("vr_nach", "vr_kon")


def aggregate_gas_windows(samples: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Deduplicate samples and aggregate them per heat and tumbling window.

    The deduplication state holds only each sample's heat, timestamp and a hash of its readings.
    """
    return (
        samples.where("gas_time IS NOT NULL")
        .withColumn("readings", F.xxhash64(*ENTITY_SCHEMAS["gas"].names))
        .dropDuplicates([*HEAT_COLUMNS, "gas_time", "readings"])
        .groupBy(
            *HEAT_COLUMNS, F.window("gas_time", duration)["start"].alias("window_start")
        )
        .agg(
            F.count("*").alias("samples"),
            F.avg("t").alias("avg_t"),
            F.max("t").alias("max_t"),
            F.avg("co").alias("avg_co"),
            F.avg("co2").alias("avg_co2"),
        )
    )


def collect_blow_samples(
    samples: DataFrame, operations: DataFrame, run: StreamRun
) -> DataFrame:
    """Join each sample to every blow of its heat that contains it, regardless of arrival order.

    Both streams are appended to Parquet logs, which avoids an unbounded state store. Each
    micro-batch is joined only to the logged rows of the heats it affects, and detects its own hot
    keys. Returns the table of all matches so far.
    """
    blows = operations.where((F.col("nop") == BLOW) & F.expr("vr_nach <= vr_kon"))
    valid_samples = samples.where("gas_time IS NOT NULL")
    events = union_all(
        [
            valid_samples.select(*_SAMPLE_COLUMNS),
            blows.select(*HEAT_COLUMNS, *_INTERVAL_COLUMNS),
        ]
    )
    sample_log = BatchLog(
        run.folder / "samples", events.select(*_SAMPLE_COLUMNS).schema
    )
    blow_log = BatchLog(
        run.folder / "blows", events.select(*HEAT_COLUMNS, *_INTERVAL_COLUMNS).schema
    )
    table = BatchLog(run.table, events.schema)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_samples = sample_log.append(
            batch_df.where("gas_time IS NOT NULL"), batch_id
        )
        new_blows = blow_log.append(batch_df.where("gas_time IS NULL"), batch_id)
        all_blows = blow_log.read().where(build_range_filter(new_samples, "nplv"))
        old_samples = sample_log.read(before=batch_id).where(
            build_range_filter(new_blows, "nplv")
        )
        table.append(
            _join_samples_to_blows(new_samples, all_blows).union(
                _join_samples_to_blows(old_samples, new_blows)
            ),
            batch_id,
        )

    run.each_batch(events, join_batch)
    return table.read()


def _join_samples_to_blows(samples: DataFrame, blows: DataFrame) -> DataFrame:
    return Intervals.of(
        blows, HEAT_KEY, *_INTERVAL_COLUMNS, keep=_INTERVAL_COLUMNS
    ).match(samples, "gas_time")
