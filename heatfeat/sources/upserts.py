"""A Parquet table that supports upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.operators.skew import lookup_join
from heatfeat.sources.storage import SharedPath


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which each key's rows come from the latest version containing it.

    An upsert writes only the changed keys, so its cost does not grow with the table. Once a read
    would span more than ``max_parts`` versions, they are compacted into a snapshot. Versions before
    the latest snapshot are never read again and can be expired.
    """

    folder: SharedPath
    keys: Sequence[str]
    max_parts: int = 32

    @property
    def version(self) -> int | None:
        """The latest version, or None if nothing has been written."""
        parts = self._parts()
        return int(parts[-1].name.partition("-")[0]) if parts else None

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert ``df``, replacing all rows for its keys; return False if ``version`` exists."""
        written = self._write(
            df.withColumn("version", F.lit(version).cast("bigint")), version
        )
        if len(self._parts()) > self.max_parts:
            self._write(self.read_versioned(), self.version, "snapshot")
        return written

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.read_versioned().drop("version")

    def read_versioned(self) -> DataFrame:
        """Return the current rows, each with the ``version`` that wrote it."""
        reader = self.folder.spark.read
        paths = [str(part) for part in self._parts()]
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        df = reader.parquet(*paths)
        if len(paths) == 1:
            return df
        # Struct comparison is null-safe per field, so rows with null keys are replaced too.
        join_key = F.struct(*self.keys).alias("_key")
        changes_df = reader.schema(df.schema).parquet(*paths[1:])
        latest_versions_df = changes_df.groupBy(join_key).agg(
            F.max("version").alias("_latest")
        )
        joined_df = lookup_join(
            df.select("*", join_key), latest_versions_df, ["_key"], "left"
        )
        return joined_df.where("_latest IS NULL OR version = _latest").select(
            *df.columns
        )

    def _write(self, df: DataFrame, version: int, kind: str = "changes") -> bool:
        part = self.folder / f"{version:012d}-{kind}"
        return part.publish_once(lambda path: df.write.parquet(str(path)))

    def _parts(self) -> list[SharedPath]:
        parts = self.folder.children()
        snapshot_indices = [
            i for i, part in enumerate(parts) if part.name.endswith("snapshot")
        ]
        return parts[max(snapshot_indices, default=0) :]
