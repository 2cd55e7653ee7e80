"""Entry points for running data quality reports on a data directory or a lake."""

from pyspark.sql import DataFrame, SparkSession

from heatfeat.concurrency import map_concurrently
from heatfeat.features.table import assemble, feature_table
from heatfeat.quality import downtime, features, heats, names, sensors, tables
from heatfeat.schemas import ENTITY_SCHEMAS, check_columns, get_stored_schema
from heatfeat.sources.lake import open_as_stored, open_shop


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored tables' schemas and count duplicate, incomplete and orphan rows.

    Raises ``SchemaError`` on a missing column, a type mismatch or a null in a required column.
    """
    stored_tables = open_as_stored(spark, data_dir)
    map_concurrently(
        spark,
        lambda entity: check_columns(
            entity, stored_tables[entity].schema, get_stored_schema(entity)
        ),
        ENTITY_SCHEMAS,
    )
    return tables.profile_tables(open_shop(spark, data_dir))


def repeated_heat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heats with duplicate records, which silently fan out feature rows and inflate sums."""
    return tables.find_duplicate_heat_records(open_shop(spark, data_dir))


def cutoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each log that the heat-end cutoff keeps and drops."""
    return tables.audit_cutoff(open_shop(spark, data_dir))


def misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows excluded from their heat's features because they are in the wrong dataset."""
    return tables.find_misfiled_rows(open_shop(spark, data_dir))


def near_miss_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operation and material names that features miss due to spacing, case or homoglyphs."""
    return names.find_near_miss_names(open_shop(spark, data_dir))


def gas_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heats whose gas features are computed from a time series with gaps."""
    return heats.find_gas_outages(open_shop(spark, data_dir))


def overlapping_blows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heats with overlapping blows, which can double-count gas samples in blow features."""
    return heats.find_overlapping_blows(open_shop(spark, data_dir))


def outlier_heats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier heats that are candidates for the exclusion list."""
    return heats.find_outlier_heats(open_shop(spark, data_dir))


def daily_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute downtime per calendar day due to faults, waiting and shortages."""
    return downtime.compute_daily_downtime(open_shop(spark, data_dir))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train and test heats covered by each feature source."""
    return features.compute_feature_coverage(open_shop(spark, data_dir))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature between the train and test heats."""
    return features.compute_train_test_drift(assemble(open_shop(spark, data_dir)))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric feature with the labels as an initial screen for feature selection."""
    train_df = feature_table(open_shop(spark, data_dir), "train")
    return features.compute_feature_label_correlation(train_df)


def approx_gas_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each gas channel to set plausible ranges and detect sensor drift."""
    return sensors.estimate_gas_quantiles(open_shop(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distinct count of each gas channel to detect stuck sensors."""
    return sensors.estimate_distinct_readings(open_shop(spark, data_dir))


def approx_heavy_heats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat numbers that account for a disproportionate share of the sensor rows."""
    return sensors.find_heavy_hitter_heats(open_shop(spark, data_dir))
