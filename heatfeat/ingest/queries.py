"""Ingestion jobs that run on a data directory.

Input comes from the directory's ``csv_lines`` table if present, otherwise from the CSV files under
it. A ``database`` missing from the catalog is created at ``location`` or in a new shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from heatfeat.concurrency import run_concurrently
from heatfeat.ingest import records
from heatfeat.ingest.loader import Loader
from heatfeat.ingest.merges import append_new_samples, upsert_records
from heatfeat.schemas import get_entity_tables
from heatfeat.shop import Shop
from heatfeat.sources.lake import DEFAULT_DATABASE, QUARANTINE, Lake
from heatfeat.sources.storage import (
    materialize,
    read_or_build_table,
    resolve_work_dir,
    write_table,
)
from heatfeat.sources.text import read_delivered_lines


def load_csv_folder(
    spark: SparkSession,
    data_dir: str,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
) -> DataFrame:
    """Append each CSV file to the table matching its stem, quarantining invalid lines.

    Returns the loaded and rejected row counts per file. An invalid file does not block the others.
    """
    loader = Loader(Lake(spark, database, location))
    return loader.load(read_delivered_lines(spark, data_dir)).report()


def load_gas_csv(
    spark: SparkSession,
    data_dir: str,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
) -> DataFrame:
    """Append the off-gas files to ``gas_train`` and ``gas_test``; return the accepted rows."""
    return _load_entity(
        "gas", read_delivered_lines(spark, data_dir), Lake(spark, database, location)
    )


def load_operations_csv(
    spark: SparkSession,
    data_dir: str,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
) -> DataFrame:
    """Append the operation-log files to their train and test tables; return the accepted rows."""
    lines = read_delivered_lines(spark, data_dir)
    return _load_entity("chronom", lines, Lake(spark, database, location))


def _load_entity(entity: str, lines: DataFrame, lake: Lake) -> DataFrame:
    return Loader(lake).load(lines, entity).rows(get_entity_tables(entity))


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the input without loading it, and quarantine invalid lines for the sender to fix."""
    parsed_df = records.parse_lines(read_delivered_lines(spark, data_dir))
    quarantine_path = resolve_work_dir(spark, out_dir, "quarantine") / QUARANTINE
    return write_table(records.rejected_lines(parsed_df), quarantine_path)


def rebuild_tables(
    spark: SparkSession,
    data_dir: str,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
) -> DataFrame:
    """Rebuild a database's 16 train and test tables from the data directory, and list them."""
    lake = Lake(spark, database, location)
    lake.rebuild(Shop.from_folder(spark, data_dir))
    return lake.listing()


def upsert_heat_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming records into a new copy of the heat table.

    The original table is not modified, and the copy is published atomically. Each run writes a new
    numbered version, so the job is always safe to rerun.
    """
    source_df = _materialize_accepted_rows(spark, data_dir, "plavki")
    merged_df = upsert_records(Shop.from_folder(spark, data_dir)["plavki"], source_df)
    return write_table(
        merged_df,
        (resolve_work_dir(spark, out_dir, "upsert") / "plavki").next_numbered(),
    )


def merge_gas_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new samples to a copy of the gas table; return row counts per heat.

    Later runs with the same ``out_dir`` append to the same copy.
    """
    target_path = resolve_work_dir(spark, out_dir, "merge") / "gas"
    _, source_df = run_concurrently(
        spark,
        lambda: read_or_build_table(
            target_path, lambda: Shop.from_folder(spark, data_dir)["gas"]
        ),
        lambda: _materialize_accepted_rows(spark, data_dir, "gas"),
    )
    return append_new_samples(target_path, source_df)


def _materialize_accepted_rows(
    spark: SparkSession, data_dir: str, entity: str
) -> DataFrame:
    """Materialize an entity's accepted rows, since a merge reads them more than once."""
    return materialize(
        records.parse_entity_rows(read_delivered_lines(spark, data_dir), entity)
    )
