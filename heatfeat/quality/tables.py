"""Data quality checks to run on the stored tables before building features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatfeat.concurrency import map_concurrently
from heatfeat.operators.frames import create_local_df, union_all
from heatfeat.schemas import (
    ENTITY_SCHEMAS,
    EVENT_TIME_COLUMNS,
    HEAT_COLUMNS,
    SchemaError,
    get_stored_schema,
)
from heatfeat.shop import Shop

# Logs to which the feature table applies the heat-end cutoff.
CUTOFF_LOGS = ("chronom", "sip", "gas")

_PROFILE_METRICS = (
    "row_count",
    "heats",
    "repeated_rows",
    "incomplete_rows",
    "orphan_rows",
)


def profile_tables(shop: Shop) -> DataFrame:
    """Count rows, heats, duplicate rows, rows with nulls and orphan rows per table and dataset.

    Raises :class:`SchemaError` if a required column contains a null.
    """
    table_profiles = map_concurrently(
        shop.spark,
        lambda entity: _profile_entity(shop, entity).collect(),
        ENTITY_SCHEMAS,
    )
    profiles = [row for rows in table_profiles for row in rows]
    null_violations = sorted(
        {f"{row.table_name}.{row.null_column}" for row in profiles if row.null_column}
    )
    if null_violations:
        raise SchemaError(f"required columns hold nulls: {', '.join(null_violations)}")
    return create_local_df(
        shop.spark,
        [
            (row.table_name, row.dataset, *[row[name] for name in _PROFILE_METRICS])
            for row in profiles
        ],
        "table_name string, dataset string, "
        + ", ".join(f"{name} bigint" for name in _PROFILE_METRICS),
    )


def _profile_entity(shop: Shop, entity: str) -> DataFrame:
    fields = get_stored_schema(entity).fields

    def find_first_null_column(column_names: list[str]) -> Column:
        return F.coalesce(
            *[F.expr(f"IF({name} IS NULL, '{name}', NULL)") for name in column_names]
        )

    has_nulls = find_first_null_column([field.name for field in fields]).isNotNull()
    null_required_column = find_first_null_column(
        [field.name for field in fields if not field.nullable]
    )
    per_heat_df = (
        _count_identical_rows(shop[entity])
        .groupBy(*HEAT_COLUMNS)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.sum(F.when(has_nulls, F.col("copies")).otherwise(0)).alias(
                "incomplete_rows"
            ),
            F.max(null_required_column).alias("null_column"),
        )
    )
    recorded_heats_df = (
        shop["plavki"]
        .select(*HEAT_COLUMNS)
        .distinct()
        .withColumn("recorded", F.lit(True))
    )
    return (
        per_heat_df.join(recorded_heats_df, list(HEAT_COLUMNS), "left")
        .groupBy(F.lit(entity).alias("table_name"), "dataset")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("heats"),
            F.expr("sum(row_count - distinct_rows) AS repeated_rows"),
            F.sum("incomplete_rows").alias("incomplete_rows"),
            F.expr("sum(IF(recorded, 0, row_count)) AS orphan_rows"),
            F.max("null_column").alias("null_column"),
        )
    )


def _count_identical_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def find_duplicate_heat_records(shop: Shop) -> DataFrame:
    """Find heats with multiple target rows, records or analyses, which fan out feature joins.

    ``conflicting`` distinguishes rows with differing values from exact duplicates. ``static_rows``
    is the heat's resulting row count in the static features.
    """
    sources = {
        "target": shop.targets,
        "plavki": shop["plavki"],
        "chugun": shop["chugun"],
    }
    version_counts_df = union_all(
        _count_identical_rows(df).select(*HEAT_COLUMNS, F.col("copies").alias(name))
        for name, df in sources.items()
    )
    return (
        version_counts_df.groupBy(*HEAT_COLUMNS)
        .agg(
            *[F.zeroifnull(F.sum(name)).alias(f"{name}_rows") for name in sources],
            (F.greatest(*[F.count(name) for name in sources]) > 1).alias("conflicting"),
        )
        .where("greatest(target_rows, plavki_rows, chugun_rows) > 1")
        .selectExpr(
            "*",
            "target_rows * greatest(plavki_rows, 1) * greatest(chugun_rows, 1) AS static_rows",
        )
    )


def find_misfiled_rows(shop: Shop) -> DataFrame:
    """Count rows per log and heat whose dataset differs from that of the heat record.

    ``dataset`` is part of the join key, so these rows are excluded from the heat's features.
    """
    heat_datasets_df = (
        shop["plavki"]
        .groupBy("nplv")
        .agg(F.avg(F.expr("int(dataset = 'train')")).alias("train_share"))
        .where("train_share IN (0, 1)")
        .selectExpr("nplv", "IF(train_share = 1, 'train', 'test') AS recorded_in")
    )
    log_counts_df = union_all(
        shop[log].groupBy(F.lit(log).alias("table_name"), *HEAT_COLUMNS).count()
        for log in EVENT_TIME_COLUMNS
    )
    return (
        log_counts_df.join(heat_datasets_df, "nplv")
        .where("dataset <> recorded_in")
        .selectExpr("table_name", *HEAT_COLUMNS, "recorded_in", "count AS row_count")
    )


def audit_cutoff(shop: Shop) -> DataFrame:
    """Count the rows of each log that the heat-end cutoff keeps and drops, by drop reason."""
    return (
        union_all(_count_verdicts_per_heat(shop, log) for log in CUTOFF_LOGS)
        .groupBy("table_name", "dataset", "verdict")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("heats"))
    )


def _count_verdicts_per_heat(shop: Shop, log: str) -> DataFrame:
    event_time = F.col(EVENT_TIME_COLUMNS[log])
    heat_end = F.col("heat_end")
    verdict = (
        F.when(event_time.isNull(), "no_time")
        .when(F.col("recorded").isNull(), "no_heat")
        .when(heat_end.isNull(), "no_end")
        .when(event_time >= heat_end, "late")
        .otherwise("kept")
    )
    joined_df = shop.join(
        log, shop.heat_ends.withColumn("recorded", F.lit(True)), "left"
    )
    return joined_df.groupBy(
        F.lit(log).alias("table_name"), *HEAT_COLUMNS, verdict.alias("verdict")
    ).count()
