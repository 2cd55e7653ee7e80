"""Read text files as numbered lines."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from heatfeat.operators.skew import summary_join
from heatfeat.schemas import LINES_SCHEMA
from heatfeat.shop import table_path
from heatfeat.sources.storage import SharedPath, materialize

# Optional table in a data directory that holds the delivered CSV files, one row per line.
LINES_TABLE = "csv_lines"


def scan_csv_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively read ``.csv`` files as lines, each with its file path and split offset."""
    text_df = reader.text(path, recursiveFileLookup=True, pathGlobFilter="*.csv")
    metadata_columns = ["_metadata.file_path", "_metadata.file_block_start"]
    return text_df.selectExpr(*metadata_columns, "value AS line_text")


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to scanned lines without moving a whole file into one partition.

    Lines within a split are read in order, so a line's number is its position in the split plus the
    line count of all preceding splits. Only those counts are shuffled.
    """
    indexed_df = materialize(
        lines_df.withColumn("place", F.monotonically_increasing_id())
    )
    split_key = ["file_path", "file_block_start"]
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = (
        indexed_df.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(*split_key, (running_total - F.col("last_place")).alias("offset"))
    )
    joined_df = summary_join(indexed_df, offsets_df, split_key)
    return joined_df.selectExpr("file_path", "place + offset AS line_no", "line_text")


def has_lines_table(
    spark: SparkSession, data_dir: str, table: str = LINES_TABLE
) -> bool:
    """Return whether a directory stores its CSV input as a lines table instead of raw files."""
    return SharedPath(spark, table_path(data_dir, table)).exists()


def read_delivered_lines(
    spark: SparkSession, data_dir: str, table: str = LINES_TABLE
) -> DataFrame:
    """Read numbered lines from a directory's lines table, falling back to its CSV files."""
    if has_lines_table(spark, data_dir, table):
        return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, table))
    return number_lines(scan_csv_files(spark.read, data_dir))
