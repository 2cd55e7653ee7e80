"""Tuning settings, read from the Spark session so that ``--conf`` can override them.

They control how work is distributed across tasks and never affect exact results. Estimates may
vary within their error bounds: a heat above the dense interval threshold gets exact blow percentiles.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this is treated as a hot key and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.heatfeat.hotKeyRows", 500_000)

# Input up to this size fits in one task regardless of skew, so hot key detection is skipped.
SMALL_INPUT_BYTES = Setting("spark.heatfeat.smallInputBytes", 64 << 20)

# Maximum number of intervals per key to scan linearly for each row. Above this, overlaps are
# converted to weights and intervals are looked up by time.
DENSE_INTERVAL_THRESHOLD = Setting("spark.heatfeat.crowdedIntervals", 64)

# Maximum input size of a streaming micro-batch.
BATCH_BYTES = Setting("spark.heatfeat.batchBytes", 64 << 30)

# Maximum number of independent writes or model fits that one step submits concurrently.
CONCURRENT_JOBS = Setting("spark.heatfeat.concurrentJobs", 8)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in Spark local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
