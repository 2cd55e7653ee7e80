"""Corpus table reader and column expressions shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored_size() -> Column:
    """Return a document's serialized size in bytes: its UTF-8 text plus one separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def pack_row_struct(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns but ``exclude`` into a ``row`` struct to avoid clashes with temp columns."""
    escaped_names = (name.replace("`", "``") for name in df.drop(*exclude).columns)
    return F.struct(*(f"`{name}`" for name in escaped_names)).alias("row")
