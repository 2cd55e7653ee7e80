"""Helpers for building DataFrames and estimating their size."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatfeat.settings import SHUFFLE_PARTITIONS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    return df.selectExpr(*columns, f"* EXCEPT ({', '.join(columns)})")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with a known size and no Python worker needed."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files and tables that ``df`` is computed from."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def input_fits_broadcast(df: DataFrame) -> bool:
    """Whether that size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return get_input_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def choose_join_hint(lookup_df: DataFrame) -> str | None:
    """Return the hint for the cheapest join strategy that the lookup's estimated size allows.

    Uses a broadcast join if the lookup is within ``spark.sql.autoBroadcastJoinThreshold``, or a
    shuffle hash join if one shuffle partition of it is. Otherwise returns ``None``, and Spark falls
    back to a sort-merge join.
    """
    spark = lookup_df.sparkSession
    size_bytes = int(
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    threshold = _get_broadcast_threshold(spark)
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if size_bytes <= threshold:
        return "broadcast"
    return "shuffle_hash" if size_bytes <= threshold * num_partitions else None


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()
