"""Merges of incoming data into existing tables, where a plain append would create duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.operators.skew import lookup_join
from heatfeat.schemas import HEAT_COLUMNS, HEAT_KEY, get_stored_schema
from heatfeat.sources.storage import SharedPath, materialize


def upsert_records(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert the latest source row for each heat, replacing all target rows for that heat.

    The latest row is the last by ``file_path``, then ``line_no``. In the result, ``merge_action``
    marks each row as ``inserted``, ``updated`` or ``kept``.
    """
    value_columns = [name for name in target_df.columns if name not in HEAT_COLUMNS]
    latest_df = source_df.groupBy(*HEAT_COLUMNS).agg(
        F.max_by(F.struct(*value_columns), F.struct("file_path", "line_no")).alias(
            "record"
        )
    )
    target_keys_df = (
        target_df.select(*HEAT_COLUMNS)
        .distinct()
        .withColumn("merge_action", F.lit("updated"))
    )
    upserted_df = latest_df.join(target_keys_df, list(HEAT_COLUMNS), "left").fillna(
        "inserted", ["merge_action"]
    )
    unchanged_df = lookup_join(
        target_df, latest_df.select(*HEAT_COLUMNS), HEAT_COLUMNS, "left_anti"
    )
    return upserted_df.select(*HEAT_COLUMNS, "record.*", "merge_action").unionByName(
        unchanged_df.withColumn("merge_action", F.lit("kept"))
    )


def append_new_samples(gas_path: SharedPath, source_df: DataFrame) -> DataFrame:
    """Append distinct source samples missing from the gas table and return row counts per heat.

    Samples are deduplicated against the current table, so rerunning after an interruption is
    idempotent. Only existing rows for heats present in the source are compared.
    """
    schema = get_stored_schema("gas")

    def read_target() -> DataFrame:
        return gas_path.spark.read.schema(schema).parquet(str(gas_path))

    def count_by_heat(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*HEAT_COLUMNS).agg(F.count("*").alias(alias))

    # Materialize the counts before appending. Within one plan, Spark treats two reads of a
    # directory as identical even if their file listings differ.
    counts_df = count_by_heat(source_df, "delivered_rows").join(
        count_by_heat(read_target(), "stored_rows"), [*HEAT_COLUMNS], "left"
    )
    counts_df = materialize(counts_df.fillna(0, ["stored_rows"]))

    existing_df = lookup_join(
        read_target(), counts_df.select(*HEAT_COLUMNS), HEAT_KEY, "left_semi"
    )
    new_df = source_df.select(*schema.names).distinct().subtract(existing_df.distinct())
    new_df.write.mode("append").parquet(str(gas_path))

    return counts_df.join(
        count_by_heat(read_target(), "final_rows"), [*HEAT_COLUMNS]
    ).selectExpr(
        *HEAT_COLUMNS,
        "stored_rows",
        "delivered_rows",
        "final_rows - stored_rows AS added_rows",
        "final_rows",
    )
