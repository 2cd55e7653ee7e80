"""Watch the landing directory and load each CSV file exactly once as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.ingest.loader import Loader
from heatfeat.schemas import LINES_SCHEMA
from heatfeat.sources.lake import Lake
from heatfeat.sources.text import (
    LINES_TABLE,
    has_lines_table,
    number_lines,
    scan_csv_files,
)
from heatfeat.streaming.runs import StreamRun, create_stream_reader, table_glob


def watch_deliveries(data_dir: str, lake: Lake, run: StreamRun) -> DataFrame:
    """Load files as they arrive in ``data_dir`` and return file and row counts per table.

    Files must arrive atomically. When the source is a lines table, each micro-batch reads all
    available data so that a file's lines are not separated from its header.
    """
    spark, loader = lake.spark, Loader(lake)
    if has_lines_table(spark, data_dir):
        lines_df = spark.readStream.schema(LINES_SCHEMA).parquet(
            table_glob(data_dir, LINES_TABLE)
        )
        run.each_batch(lines_df, lambda batch_df, _: loader.load_new(batch_df))
    else:
        text_df = scan_csv_files(create_stream_reader(spark), data_dir)
        run.each_batch(
            text_df, lambda batch_df, _: loader.load_new(number_lines(batch_df))
        )

    load_stats_df = (
        loader.report()
        .groupBy("table_name")
        .agg(F.count("*").alias("files"), F.sum("rejected_rows").alias("rejected_rows"))
    )
    return load_stats_df.join(lake.listing(), "table_name", "left").select(
        "table_name",
        "files",
        F.zeroifnull("row_count").alias("loaded_rows"),
        "rejected_rows",
    )
