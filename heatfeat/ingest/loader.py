"""Resumable loading of CSV lines into lake tables."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatfeat.concurrency import map_concurrently
from heatfeat.ingest.records import REJECTED, SKIPPED, file_report, parse_lines
from heatfeat.operators.frames import move_columns_first, create_local_df, union_all
from heatfeat.operators.skew import lookup_join
from heatfeat.schemas import LINES_SCHEMA, DeclaredTable
from heatfeat.sources.lake import QUARANTINE, Lake
from heatfeat.sources.storage import SharedPath

_REPORT_SCHEMA = (
    "file_path string, table_name string, loaded_rows bigint, rejected_rows bigint"
)


@dataclass(frozen=True)
class Load:
    """A single load into a lake, with the directory that holds its staged rows and report."""

    lake: Lake
    folder: SharedPath

    def report(self) -> DataFrame:
        """Return the target table and the loaded and rejected row counts for each file."""
        return self.lake.spark.read.schema(_REPORT_SCHEMA).parquet(
            str(self.folder / "report")
        )

    def rows(self, tables: Sequence[DeclaredTable]) -> DataFrame:
        """Return the rows this load added to ``tables``, with their file, line and dataset."""

        def read_loaded_rows(table: DeclaredTable) -> DataFrame:
            schema = StructType(
                [LINES_SCHEMA["file_path"], LINES_SCHEMA["line_no"], *table.schema]
            )
            df = self.lake.read_adopted(table.name, self.folder.name, schema)
            return df.withColumn("dataset", F.lit(table.dataset))

        return move_columns_first(
            union_all(map(read_loaded_rows, tables)), "file_path", "line_no", "dataset"
        )

    def hand_over(self) -> None:
        """Move any remaining staged files into their target tables."""

        def move_partition(partition_dir: SharedPath) -> None:
            destination = partition_dir.name.removeprefix("destination=")
            if destination != SKIPPED and (files := partition_dir.children()):
                table_name = QUARANTINE if destination == REJECTED else destination
                self.lake.adopt(table_name, files, self.folder.name)

        map_concurrently(
            self.lake.spark, move_partition, (self.folder / "records").children()
        )


class Loader:
    """Appends valid lines to the table matching their file name and quarantines the rest.

    Lines are parsed and written once, to one staging directory per table, and the completed files
    are then moved into the tables. The files also record each row's source file and line number.
    Parquet resolves columns by name, so each table exposes only the columns in its own schema.

    A load is committed once it is fully staged. If it is interrupted while moving files, the next
    loader moves the rest. Concurrent loaders on the same lake are not supported.
    """

    def __init__(self, lake: Lake):
        self.lake = lake.create_missing_tables()
        self._folder = lake.generation / "loads"
        for load in self.loads[-1:]:
            load.hand_over()

    @property
    def loads(self) -> list[Load]:
        """The load history of the lake's current tables, oldest first."""
        return [Load(self.lake, load_dir) for load_dir in self._folder.children()]

    def load(self, lines: DataFrame, entity: str | None = None) -> Load:
        """Load all files, or only those for ``entity``, including previously loaded ones."""
        parsed_df = parse_lines(lines, entity)

        def stage(staging_dir: SharedPath) -> None:
            parsed_df.write.partitionBy("destination").parquet(
                str(staging_dir / "records")
            )
            staged_df = self.lake.spark.read.schema(parsed_df.schema).parquet(
                str(staging_dir / "records")
            )
            file_report(staged_df).write.parquet(str(staging_dir / "report"))

        load = Load(
            self.lake, self._folder / f"{len(self.loads) + 1:09d}-{uuid.uuid4().hex}"
        )
        load.folder.publish_once(stage)
        load.hand_over()
        return load

    def load_new(self, lines: DataFrame) -> None:
        """Load CSV files incrementally, skipping paths processed by an earlier load."""
        if self.loads:
            loaded_paths_df = self.report().select("file_path")
            lines = lookup_join(lines, loaded_paths_df, ["file_path"], "left_anti")
        if not lines.where("endswith(file_path, '.csv')").isEmpty():
            self.load(lines)

    def report(self) -> DataFrame:
        """Return the target table and loaded and rejected row counts per file for every load."""
        report_paths = [str(load.folder / "report") for load in self.loads]
        if not report_paths:
            return create_local_df(self.lake.spark, [], _REPORT_SCHEMA)
        return self.lake.spark.read.schema(_REPORT_SCHEMA).parquet(*report_paths)
