"""Read tables as streams and run checkpointed, restartable streaming queries."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from heatfeat.operators.frames import create_local_df
from heatfeat.schemas import get_stored_schema
from heatfeat.settings import BATCH_BYTES, SHUFFLE_PARTITIONS, overridden, is_local_mode
from heatfeat.shop import table_path, with_dataset
from heatfeat.sources.storage import (
    SharedPath,
    read_or_build_table,
    scratch_scope,
    resolve_work_dir,
)
from heatfeat.sources.upserts import UpsertTable

# With no watermark, state grows without bound and must be kept off the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes a backlog in micro-batches of bounded size."""
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES.get(spark))


def table_glob(data_dir: str, name: str) -> str:
    """Return a table's path as a glob, so a stream can read either a single file or a directory."""
    return re.sub(r"[^/]+$", r"{\g<0>}", table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Stream an entity's existing and newly arriving files using its declared schema."""
    reader = create_stream_reader(spark).schema(get_stored_schema(entity))
    return with_dataset(reader.parquet(table_glob(data_dir, entity)), entity)


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table partitioned by batch ID. Replayed batches are ignored."""

    folder: SharedPath
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch idempotently and return its stored rows."""
        return read_or_build_table(
            self.folder / f"batch={batch_id}", lambda: df[self.schema.names]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        reader = self.folder.spark.read.schema(
            StructType([*self.schema]).add("batch", "long")
        )
        df = reader.parquet(str(self.folder.make_folder()))
        return (df if before is None else df.where(f"batch < {before}")).drop("batch")


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location, output location and trigger of a streaming query.

    By default the query processes the available data and terminates. If ``every`` is a trigger
    interval such as ``"1 minute"``, it runs until stopped. Either way, the next run in the same
    directory resumes from the checkpoint without losing or duplicating rows.
    """

    folder: SharedPath
    every: str | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, out_dir: str | None, every: str | None = None
    ) -> "StreamRun":
        """Create a run in ``out_dir``, defaulting to a new directory on shared storage."""
        return cls(resolve_work_dir(spark, out_dir, "stream"), every)

    @property
    def table(self) -> SharedPath:
        return self.folder / "table"

    @property
    def progress(self) -> SharedPath:
        return self.folder / "progress"

    def upsert(
        self,
        aggregate_df: DataFrame,
        keys: Sequence[str],
        until: Callable[[], bool] | None = None,
    ) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation and return the output table.

        With a trigger interval, ``until`` is called before each micro-batch, and the query stops if
        it returns True.
        """
        table = UpsertTable(self.table, keys)
        stop_event = Event()

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.every and until and until():
                stop_event.set()
            if not table.upsert(batch_df, batch_id):
                # A replayed batch must still be computed, or its state updates are not committed.
                batch_df.write.format("noop").mode("append").save()

        self._run(
            aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            stop_event,
        )
        return self.read_upserted(table, aggregate_df.schema)

    def each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID.

        The handler must be idempotent, because the last batch may be replayed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        self._run(stream_df.writeStream.foreachBatch(process_batch))

    def read_upserted(self, table: UpsertTable, schema: StructType | str) -> DataFrame:
        """Read an upsert table, or return an empty DataFrame if no batch has been written."""
        return (
            create_local_df(self.folder.spark, [], schema)
            if table.version is None
            else table.read()
        )

    def _run(self, writer: DataStreamWriter, stop_event: Event | None = None) -> None:
        spark = self.folder.spark
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with overridden(spark, _get_state_settings(spark)):
            query = writer.trigger(**trigger).start(
                checkpointLocation=str(self.progress)
            )
        try:
            while not query.awaitTermination(1):
                if stop_event and stop_event.is_set():
                    break
        finally:
            query.stop()


def _get_state_settings(spark: SparkSession) -> dict[str, object]:
    """Return the state store settings, preferring session values, and the state partition count."""
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_SETTINGS.items()
    }
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if is_local_mode(spark):
        # Each partition has its own state store and is never coalesced, so cap at the core count.
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return settings | {SHUFFLE_PARTITIONS: num_partitions}
