"""Detect blows by sessionizing the lance stream, without waiting for the operation log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatfeat.operators.skew import lookup_join
from heatfeat.schemas import HEAT_COLUMNS
from heatfeat.sources.storage import materialize
from heatfeat.sources.upserts import UpsertTable
from heatfeat.streaming.runs import StreamRun

# Maximum gap (inclusive) between consecutive oxygen flow readings in the same session.
MAX_GAP = timedelta(seconds=60)

_SESSION_SCHEMA = """dataset string, nplv bigint, session_start timestamp_ntz, session_end timestamp_ntz,
    readings bigint, avg_ras double, min_pol double"""


def track_sessions(readings: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain and return a table of continuous oxygen flow sessions per heat.

    An arbitrarily late reading can bridge two sessions, which Spark's session windows support only
    in complete output mode. The output table therefore serves as the state: each micro-batch is
    merged with the existing sessions of the affected heats, and the result is upserted.
    """
    table = UpsertTable(run.table, HEAT_COLUMNS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions = _build_partial_sessions(batch_df)
        if table.version is not None:
            sessions = materialize(sessions)
            affected_heats = sessions.select(*HEAT_COLUMNS).distinct()
            sessions = sessions.unionByName(
                lookup_join(table.read(), affected_heats, HEAT_COLUMNS, "left_semi")
            )
        table.upsert(_merge_sessions(sessions), batch_id)

    run.each_batch(readings.where("sec IS NOT NULL AND ras > 0"), merge_batch)
    return run.read_upserted(table, _SESSION_SCHEMA)


def _build_partial_sessions(readings: DataFrame) -> DataFrame:
    """Pre-aggregate by heat and ``MAX_GAP`` window, whose readings always share a session."""
    return (
        readings.groupBy(*HEAT_COLUMNS, F.window("sec", f"{MAX_GAP.seconds} seconds"))
        .agg(
            F.min("sec").alias("session_start"),
            F.max("sec").alias("session_end"),
            F.count("*").alias("readings"),
            F.avg("ras").alias("avg_ras"),
            F.min("pol").alias("min_pol"),
        )
        .drop("window")
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions that overlap or are at most ``MAX_GAP`` apart.

    A heat has at most two partial sessions per clock minute, regardless of its number of readings,
    so a single task can sort them.
    """
    heat_window = Window.partitionBy(*HEAT_COLUMNS).orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        heat_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens", F.col("session_start") > max_prev_end + F.lit(MAX_GAP)
        )
        .withColumn("session_no", F.count_if("opens").over(heat_window))
        .groupBy(*HEAT_COLUMNS, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("readings").alias("readings"),
            F.expr("sum(avg_ras * readings) / sum(readings)").alias("avg_ras"),
            F.min("min_pol").alias("min_pol"),
        )
        .drop("session_no")
    )
