"""Build the wide feature table, with one schema for both training and scoring.

Each feature column stores its extractor's name in column metadata, which Parquet preserves. The
model inputs and their order can therefore be derived from a stored table's schema alone.
"""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from heatfeat.features.additions import addition_features
from heatfeat.features.blow import blow_temperatures
from heatfeat.features.charge import static_features
from heatfeat.features.gas import gas_features
from heatfeat.features.operations import operation_features
from heatfeat.features.targets import valid_targets
from heatfeat.operators.frames import move_columns_first, create_local_df
from heatfeat.operators.skew import HotKeys
from heatfeat.schemas import EXCLUDED_HEATS, HEAT_COLUMNS, HEAT_KEY, LABELS
from heatfeat.shop import Job, Shop
from heatfeat.sources.storage import materialize, materialize_job

log = logging.getLogger(__name__)

# Extractors that aggregate a log to one row per heat, in output column order.
LOG_EXTRACTORS: Mapping[str, Job] = {
    "operation_features": operation_features,
    "addition_features": addition_features,
    "gas_features": gas_features,
    "blow_temperature_features": blow_temperatures,
}

# Spark data types for each feature role. Within an extractor, model inputs follow this order.
ROLES = {
    "float": FractionalType,
    "int": IntegralType | BooleanType,
    "category": StringType,
    "time": TimestampNTZType | TimestampType | DateType,
}

# Subset of the 90 columns used to preview a table, covering every extractor.
OVERVIEW_COLUMNS = """
    nplv tst c
    plavka_vr_kon plavka_nmz plavka_st_furm plavka_st_gol ves si data_zamera
    sum_o2 lom_nagrev_total_minutes torcr_count sliv_shlaka_total_sec ozhidanie_total_min
    ugol_cnt flumag_sum uzvcoi_avg flusfomi_std first_sip last_sip
    min_v max_t avg_co srd_co2 avg_o2
    avg_t_produvka std_t_produvka min_t_produvka percentile_10_produvka percentile_90_produvka
""".split()


@dataclass(frozen=True)
class Feature:
    """The name, source extractor and role of a feature column."""

    name: str
    extractor: str
    role: str


def assemble(
    shop: Shop,
    extractors: Mapping[str, Job] = LOG_EXTRACTORS,
    excluded_heats: Sequence[int] = EXCLUDED_HEATS,
) -> DataFrame:
    """Join valid target rows to their static and extracted features for all of the shop's modes.

    Each heat has one row per combination of target row and static row. If an extractor returns no
    row for a heat, all its columns are null, including counts, to distinguish missing data from 0.
    """
    jobs = {"static_features": static_features, **extractors}
    static_df, *agg_dfs = [
        _tag_with_extractor(job(shop), name) for name, job in jobs.items()
    ]
    _validate_unique_names([static_df, *agg_dfs])

    hot_keys = HotKeys(static_df, HEAT_KEY)
    df = hot_keys.join(static_df, valid_targets(shop, excluded_heats))
    for agg_df in agg_dfs:
        df = hot_keys.join(df, agg_df, "left")
    return move_columns_first(df, *HEAT_COLUMNS, *LABELS)


def feature_table(
    shop: Shop,
    mode: str,
    extractors: Mapping[str, Job] = LOG_EXTRACTORS,
    excluded_heats: Sequence[int] = EXCLUDED_HEATS,
) -> DataFrame:
    """Build the training or scoring table: ``nplv``, labels, three timestamps and 84 features."""
    df = assemble(shop.only(mode), extractors, excluded_heats).drop("dataset")
    input_cols = model_inputs(df)
    log.info(
        "The %s table has %d features: %s", mode, len(input_cols), ", ".join(input_cols)
    )
    return df


def training_table(
    shop: Shop, extractors: Mapping[str, Job] = LOG_EXTRACTORS
) -> DataFrame:
    """Materialize the training table to avoid recomputing it on each pass of model fitting."""
    return materialize_job(shop.spark, lambda: feature_table(shop, "train", extractors))


def extend_extractors(extra_jobs: Sequence[Job]) -> dict[str, Job]:
    """Return the default extractors plus custom ones, wrapped to raise on duplicate heat keys."""

    def run_validated(extractor: Job, shop: Shop) -> DataFrame:
        df = materialize(extractor(shop))
        if duplicate := df.groupBy(*HEAT_COLUMNS).count().where("count > 1").first():
            raise ValueError(f"an added extractor repeats heat {duplicate.nplv}")
        return df

    wrapped = {
        f"added_{i}": partial(run_validated, job) for i, job in enumerate(extra_jobs, 1)
    }
    return {**LOG_EXTRACTORS, **wrapped}


def list_features(df: DataFrame) -> list[Feature]:
    """List a feature table's extracted columns, ordered by extractor, role and name."""
    features = [
        Feature(field.name, field.metadata["extractor"], _infer_role(field))
        for field in df.schema
        if "extractor" in field.metadata
    ]
    extractors = [feature.extractor for feature in features]
    roles = list(ROLES)
    return sorted(
        features,
        key=lambda f: (extractors.index(f.extractor), roles.index(f.role), f.name),
    )


def model_inputs(
    df: DataFrame, roles: Sequence[str] = ("float", "int", "category")
) -> list[str]:
    """Return the ordered model input columns, excluding keys, labels and by default timestamps."""
    return [feature.name for feature in list_features(df) if feature.role in roles]


def numeric_inputs(df: DataFrame) -> list[str]:
    """Return the numeric model input columns."""
    return model_inputs(df, ["float", "int"])


def categorical_inputs(df: DataFrame) -> list[str]:
    """Return the categorical model input columns."""
    return model_inputs(df, ["category"])


def feature_roles(df: DataFrame) -> DataFrame:
    """Return one row per extracted column, with its role and model input position."""
    positions = {
        name: position for position, name in enumerate(model_inputs(df), start=1)
    }
    return create_local_df(
        df.sparkSession,
        [
            (f.name, f.extractor, f.role, positions.get(f.name))
            for f in list_features(df)
        ],
        "feature string, extractor string, feature_role string, input_no int",
    )


def _tag_with_extractor(df: DataFrame, extractor: str) -> DataFrame:
    fields = [
        (
            field
            if field.name in HEAT_COLUMNS
            else StructField(
                field.name, field.dataType, metadata={"extractor": extractor}
            )
        )
        for field in df.schema
    ]
    return df.to(StructType(fields))


def _infer_role(field: StructField) -> str:
    for role, types in ROLES.items():
        if isinstance(field.dataType, types):
            return role
    raise TypeError(
        f"feature {field.name} has the unusable type {field.dataType.simpleString()}"
    )


def _validate_unique_names(dfs: Sequence[DataFrame]) -> None:
    counts = Counter([*LABELS, *[name.lower() for df in dfs for name in df.columns]])
    duplicates = sorted(
        name for name, n in counts.items() if n > 1 and name not in HEAT_COLUMNS
    )
    if duplicates:
        raise ValueError(f"feature names are used twice: {duplicates}")
