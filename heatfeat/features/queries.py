"""Entry points that run the feature jobs against a data directory or lake.

The ``mode`` parameter restricts a job to ``train`` or ``test`` heats; other values are rejected.
By default, both datasets are processed in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from heatfeat.features import (
    additions,
    blow,
    charge,
    gas,
    lance,
    operations,
    table,
    templates,
)
from heatfeat.features.targets import screen_targets
from heatfeat.schemas import EXCLUDED_HEATS, HEAT_COLUMNS
from heatfeat.shop import Shop
from heatfeat.sources.lake import open_as_stored, open_shop
from heatfeat.sources.storage import scratch_scope, resolve_work_dir, write_table


def screen_target_heats(
    spark: SparkSession, data_dir: str, excluded_heats: Sequence[int] = EXCLUDED_HEATS
) -> DataFrame:
    """Tag each target row as valid for training or scoring, or with its rejection reason."""
    return screen_targets(open_shop(spark, data_dir), excluded_heats)


def static_features(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Extract the 18 features from each target heat's record and hot-metal analysis."""
    return charge.static_features(open_shop(spark, data_dir, mode))


def scrap_features(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Aggregate scrap loads per heat, including their share of the metal charge."""
    return charge.scrap_features(open_shop(spark, data_dir, mode))


def operation_features(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Compute the 11 operation features for each target heat."""
    return operations.operation_features(open_shop(spark, data_dir, mode))


def operation_totals(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Compute totals by heat and operation name, for exploring new duration features."""
    return operations.operation_totals(open_shop(spark, data_dir, mode))


def operation_durations(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Compute the duration of each logged operation."""
    return operations.operation_durations(open_shop(spark, data_dir, mode))


def addition_features(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Compute the 18 bulk addition features for each heat."""
    return additions.addition_features(open_shop(spark, data_dir, mode))


def numbered_additions(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Number each heat's additions in chronological order."""
    return additions.numbered_additions(open_shop(spark, data_dir, mode))


def material_statistics(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Compute addition weight statistics by heat and bulk material."""
    return additions.material_statistics(open_shop(spark, data_dir, mode))


def additions_by_blow_phase(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Aggregate each heat's additions by their timing relative to its blows."""
    return additions.additions_by_blow_phase(open_shop(spark, data_dir, mode))


def gas_features(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Compute the 32 features from each heat's off-gas time series."""
    return gas.gas_features(open_shop(spark, data_dir, mode))


def gas_before_heat_end(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Return the gas samples usable for features, joined to each recorded heat end they precede."""
    return open_shop(spark, data_dir, mode).paired_with_ends("gas")


def gas_features_before_end(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Aggregate gas samples at cutoffs up to 20 minutes before heat end, for early predictions."""
    return gas.gas_features_before_end(open_shop(spark, data_dir, mode))


def gas_operation_join(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Left join each gas sample to the operations active at its timestamp."""
    return gas.gas_operation_join(open_shop(spark, data_dir, mode))


def gas_by_operation(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Aggregate gas temperature and composition by heat and operation name."""
    return gas.gas_by_operation(open_shop(spark, data_dir, mode))


def blow_temperature_features(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Compute the five gas temperature features over each heat's blows."""
    return blow.blow_temperature_features(open_shop(spark, data_dir, mode))


def blow_gas_composition(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Compute statistics for all eight gas channels over each heat's blows."""
    return blow.blow_gas_composition(open_shop(spark, data_dir, mode))


def blow_gas_profile(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Compute the decarburisation profile over ten time buckets of each heat's main blow."""
    return blow.blow_gas_profile(open_shop(spark, data_dir, mode))


def approx_blow_percentiles(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Compute approximate blow temperature percentiles per heat without sorting the samples."""
    return blow.approx_blow_percentiles(open_shop(spark, data_dir, mode))


def lance_features(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Aggregate oxygen flow and lance height per heat over readings with positive flow."""
    return lance.lance_features(open_shop(spark, data_dir, mode))


def oxygen_blown(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Compute the oxygen volume blown per heat, which is often missing from the operation log."""
    return lance.oxygen_blown(open_shop(spark, data_dir, mode))


def gas_with_lance_state(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Align gas samples with lance readings using an as-of join."""
    return lance.gas_with_lance_state(open_shop(spark, data_dir, mode))


def sql_template_extractor(
    spark: SparkSession,
    data_dir: str,
    mode: str | None = None,
    template: str = templates.OPERATION_COUNTS_TEMPLATE,
    cond: str = "",
) -> DataFrame:
    """Extract features with a SQL template; defaults to operation counts per target heat."""
    return templates.SqlExtractor(template, cond)(open_shop(spark, data_dir, mode))


def sql_text_query(
    spark: SparkSession, data_dir: str, query: str = templates.HEAT_LENGTHS_QUERY
) -> DataFrame:
    """Run a SQL query against the 16 tables; defaults to heat durations by month and route."""
    return templates.run_sql(open_shop(spark, data_dir), query)


def write_feature_table(
    spark: SparkSession, data_dir: str, mode: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full feature table for one mode and return its overview columns."""
    with scratch_scope():
        df = table.feature_table(open_shop(spark, data_dir), mode)
        written_df = write_table(
            df, resolve_work_dir(spark, out_dir, "features") / f"{mode}_features"
        )
    return written_df.select(*table.OVERVIEW_COLUMNS)


def train_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training table: labels and all 84 features of every labelled heat."""
    return write_feature_table(spark, data_dir, "train", out_dir)


def test_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the scoring table for the test heats, with the same schema as the training table."""
    return write_feature_table(spark, data_dir, "test", out_dir)


def feature_matrix(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Return the key columns and the 84 features in model input order, for custom models."""
    df = table.assemble(open_shop(spark, data_dir, mode))
    return df.select(*HEAT_COLUMNS, *table.model_inputs(df))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role and model input position of each feature in the training table.

    Roles are inferred from the stored schema, so no rows are read.
    """
    stored = open_as_stored(spark, data_dir)
    empty_shop = Shop(spark, lambda entity: stored[entity].limit(0))
    return table.feature_roles(table.feature_table(empty_shop, "train"))
