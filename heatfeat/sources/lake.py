"""A shop's 16 train and test tables, stored as a database in the Spark catalog."""

import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatfeat.concurrency import map_concurrently
from heatfeat.functions.literals import sql_text
from heatfeat.operators.frames import create_local_df, union_all
from heatfeat.schemas import (
    DECLARED_TABLES,
    REJECTED_LINES_SCHEMA,
    DeclaredTable,
    check_columns,
    get_entity_tables,
)
from heatfeat.shop import Shop, table_path, with_dataset
from heatfeat.sources.storage import SharedPath, resolve_work_dir

DEFAULT_DATABASE = "lake"

# Marks a job's source as a catalog database name rather than a directory.
DATABASE_PREFIX = "database:"

# Table of CSV lines that failed to load.
QUARANTINE = "csv_quarantine"

# Table metadata keys that indicate a partitioned or bucketed layout instead of a flat directory.
_LAYOUTS = {"partition_columns", "bucket_columns"}


class Lake:
    """A database of external Parquet tables.

    The declared tables are stored in a numbered *generation* directory. A rebuild starts a new
    generation, so it deletes no data and can read from the tables it replaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str = DEFAULT_DATABASE,
        location: str | None = None,
    ):
        """Open a database, creating it at ``location`` or in a new directory if it is missing."""
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"{database!r} is not a valid database name")
        self.spark, self.database = spark, database
        db_dir = resolve_work_dir(spark, location, database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_text(db_dir.qualified)}"
        )
        metadata = dict(spark.sql(f"DESCRIBE DATABASE {database}").collect())
        self.location = SharedPath(spark, unquote(metadata["Location"]))
        if location is not None and self.location.qualified != db_dir.qualified:
            raise ValueError(
                f"database {database} lies at {self.location}, not at {location}"
            )

    @classmethod
    def at(cls, lake_dir: SharedPath) -> "Lake":
        """Open a job's own lake in ``lake_dir``, deriving the database name from the path."""
        suffix = uuid.uuid5(uuid.NAMESPACE_URL, lake_dir.qualified).hex
        return cls(lake_dir.spark, f"{DEFAULT_DATABASE}_{suffix}", str(lake_dir))

    @classmethod
    def find(cls, spark: SparkSession, source: str) -> "Lake | None":
        """Resolve ``database:NAME`` or a lake directory to a lake; return None for other paths."""
        if (database := source.removeprefix(DATABASE_PREFIX)) != source:
            if not spark.catalog.databaseExists(database):
                raise ValueError(
                    f"the catalog has no database {database}; give its folder instead"
                )
            return cls(spark, database)
        path = SharedPath(spark, source)
        return (
            cls.at(path).create_missing_tables()
            if (path / "generations").exists()
            else None
        )

    @property
    def generation(self) -> SharedPath:
        """The directory containing the current tables and their load history."""
        return (self.location / "generations").last_numbered()

    def create_missing_tables(self) -> "Lake":
        """Register the declared and quarantine tables, keeping any data from earlier sessions.

        Tables that are already in the catalog must have the declared columns.
        """
        generation = self.generation
        existing_tables = self.table_names()

        def ensure_table(table_dir: SharedPath, schema: StructType) -> None:
            if table_dir.name in existing_tables:
                check_columns(table_dir.name, self.table(table_dir.name).schema, schema)
            else:
                self._create_table(table_dir, schema)

        table_specs = [
            (generation / table.name, table.schema) for table in DECLARED_TABLES
        ]
        table_specs.append((self.location / QUARANTINE, REJECTED_LINES_SCHEMA))
        map_concurrently(self.spark, lambda spec: ensure_table(*spec), table_specs)
        return self

    def rebuild(self, shop: Shop | None = None) -> None:
        """Drop and recreate only the 16 declared tables, either from ``shop`` or empty.

        The data is written first, so a failed write leaves the old tables in place.
        """

        def write_tables(staging_dir: SharedPath) -> None:
            def write(table: DeclaredTable) -> None:
                shop.declared(table).write.parquet(str(staging_dir / table.name))

            staging_dir.make_folder()
            map_concurrently(self.spark, write, DECLARED_TABLES if shop else [])

        (self.location / "generations").next_numbered().publish_once(write_tables)
        for table in DECLARED_TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{table.name}")
        self.create_missing_tables()

    def table_names(self) -> list[str]:
        """List the tables in this database, excluding temporary views."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        return [row.tableName for row in tables if not row.isTemporary]

    def table(self, name: str) -> DataFrame:
        """Refresh a table and return its current contents."""
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.spark.table(f"{self.database}.{name}")

    def shop(self) -> Shop:
        """Return a shop backed by the lake's tables, for building features."""

        def read_entity(entity: str) -> DataFrame:
            return union_all(
                self.table(table.name).withColumn("dataset", F.lit(table.dataset))
                for table in get_entity_tables(entity)
            )

        return Shop(self.spark, read_entity)

    def adopt(self, name: str, files: Sequence[SharedPath], batch_id: str) -> None:
        """Append staged Parquet files to a table by moving them in with a ``batch_id`` prefix."""
        table_dir = self._folder_of(name).make_folder()
        map_concurrently(
            self.spark,
            lambda file: file.rename(table_dir / f"{batch_id}-{file.name}"),
            files,
        )
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def read_adopted(self, name: str, batch_id: str, schema: StructType) -> DataFrame:
        """Read the files a batch appended; ``schema`` may include columns the table lacks."""
        reader = self.spark.read.schema(schema).option(
            "pathGlobFilter", f"{batch_id}-*"
        )
        return reader.parquet(str(self._folder_of(name)))

    def listing(self) -> DataFrame:
        """List the declared tables in the catalog with their actual column and row counts.

        Tables with a ``_train`` or ``_test`` suffix also get a ``DROP TABLE`` statement.
        """
        declared = {table.name for table in DECLARED_TABLES}

        def describe(name: str) -> tuple[str, int, int, str | None]:
            df = self.table(name)
            drop_statement = (
                f"DROP TABLE {name};" if name.endswith(("_train", "_test")) else None
            )
            return name, len(df.columns), df.count(), drop_statement

        return create_local_df(
            self.spark,
            map_concurrently(
                self.spark, describe, sorted(declared.intersection(self.table_names()))
            ),
            "table_name string, column_count int, row_count bigint, drop_statement string",
        )

    def _create_table(self, table_dir: SharedPath, schema: StructType) -> None:
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.database}.{table_dir.name} ({columns_ddl}) "
            f"USING parquet LOCATION {sql_text(table_dir.make_folder().qualified)}"
        )

    def _folder_of(self, name: str) -> SharedPath:
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.database}.{name} AS JSON"
        )
        metadata = json.loads(metadata_df.collect()[0][0])
        if (
            metadata.get("provider", "").lower() != "parquet"
            or metadata.keys() & _LAYOUTS
        ):
            raise ValueError(f"{self.database}.{name} is not a plain Parquet table")
        return SharedPath(self.spark, metadata["location"])


def open_shop(spark: SparkSession, source: str, mode: str | None = None) -> Shop:
    """Open a shop from a data directory, a lake directory or a catalog ``database:NAME``."""
    lake = Lake.find(spark, source)
    shop = lake.shop() if lake else Shop.from_folder(spark, source)
    return shop if mode is None else shop.only(mode)


def open_as_stored(spark: SparkSession, source: str) -> Shop:
    """Open a shop using its tables' stored schemas instead of the declared ones."""
    if lake := Lake.find(spark, source):
        return lake.shop()
    return Shop(
        spark,
        lambda entity: with_dataset(
            spark.read.parquet(table_path(source, entity)), entity
        ),
    )
