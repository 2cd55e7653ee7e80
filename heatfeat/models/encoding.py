"""Imputation and categorical encoding for feature tables, fitted on training rows only."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, chain, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from heatfeat.concurrency import run_concurrently, map_concurrently
from heatfeat.evaluation.folds import NUM_FOLDS, inner_fold
from heatfeat.evaluation.metrics import TOLERANCES
from heatfeat.features.table import categorical_inputs, model_inputs, numeric_inputs
from heatfeat.operators.frames import input_fits_broadcast
from heatfeat.operators.running import with_row_number
from heatfeat.operators.skew import HotKeys, lookup_join
from heatfeat.schemas import HEAT_COLUMNS, LABELS
from heatfeat.sources.storage import materialize

UNKNOWN_CODE = -1

# The column that holds all of a row's model inputs.
INPUTS_COLUMN = "inputs"

# Target encoding smoothing: the weight, in rows, of the global mean in each category's estimate.
SMOOTHING_ROWS = 1

# Whole-stage codegen handles up to 100 aggregation buffer fields, and each feature needs three.
FEATURES_PER_SCAN = 32

# Generated code for this many inputs stays well below the JIT's method size limit of 8,000 bytes.
MAX_EXPRESSIONS_PER_METHOD = 16


def get_categorical_columns(df: DataFrame) -> list[str]:
    """Return the categorical feature names in column order."""
    return sorted(categorical_inputs(df), key=df.columns.index)


def encode_categories(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Ordinal-encode each category as its zero-based index among the sorted values in ``train``.

    Nulls and unseen values get -1. The values stay distributed, whatever their cardinality.
    """
    names = get_categorical_columns(train)
    categories_df = train.unpivot([], names, "feature", "value").dropna().distinct()
    codes_df = materialize(with_row_number(categories_df, ["feature"], ["value"]))
    encoded_df = rows.select(*HEAT_COLUMNS, *names)
    for name in names:
        lookup_df = codes_df.where(F.col("feature") == name).select(
            F.col("value").alias(name),
            (F.col("row_no") - 1).cast("int").alias(f"{name}_code"),
        )
        encoded_df = lookup_join(encoded_df, lookup_df, [name], "left").drop(name)
    return encoded_df.fillna(UNKNOWN_CODE, [f"{name}_code" for name in names])


def impute(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Mean-impute the numeric features as doubles; ``missing_features`` lists the imputed ones."""
    imputed_exprs = {
        name: f"coalesce(double(`{name}`), double('{mean!r}'))"
        for name, mean in _compute_means(train).items()
    }
    missing_sql = ", ".join(
        f"IF(`{name}` IS NULL, '{name}', NULL)" for name in sorted(imputed_exprs)
    )
    return rows.selectExpr(
        *HEAT_COLUMNS,
        *[
            f"{imputed_exprs[name]} AS `{name}`"
            for name in rows.columns
            if name in imputed_exprs
        ],
        f"concat_ws(',', {missing_sql}) AS missing_features",
    )


class InputSlot(NamedTuple):
    """One model input: its source feature, SQL expression and the labels whose models may use it."""

    feature: str
    sql: str
    labels: Sequence[str] = LABELS


@dataclass(frozen=True)
class Encoder:
    """Transforms feature rows into model inputs.

    Numeric features pass through, with null and non-finite values replaced by their fill value.
    Categories are target-encoded as effects: the category's mean label minus the global mean, or 0
    if unseen. ``effects`` has one row per category value and stays distributed at any cardinality.
    The ``flagged`` features, which had missing values in training, also get a missing indicator.
    """

    names: Sequence[str]
    fill_values: Mapping[str, float]
    flagged: Sequence[str]
    effects: DataFrame

    @classmethod
    def fit(cls, train: DataFrame) -> "Encoder":
        jobs = partial(_compute_imputation_stats, train), partial(_effects, train)
        (means, flagged), effects_df = run_concurrently(train.sparkSession, *jobs)
        fill_values = {
            name: mean if math.isfinite(mean) else 0.0 for name, mean in means.items()
        }
        return cls(model_inputs(train), fill_values, flagged, effects_df)

    @cached_property
    def slots(self) -> list[InputSlot]:
        """The input slots, in the order of the ``inputs`` array."""
        slots = [
            InputSlot(
                name,
                f"IF({_is_missing(name, True)}, {fill_value!r}D, double(`{name}`))",
            )
            for name, fill_value in self.fill_values.items()
        ]
        for (index, name), label in product(enumerate(self._categories), LABELS):
            # Quantile binning merges rare values no matter how far apart they are. Rounding to half
            # a tolerance leaves few enough distinct effects for each to get its own bin.
            effect_sql = f"nvl(_effect_{index}.{label}, 0)"
            slots += [
                InputSlot(name, effect_sql, [label]),
                InputSlot(name, f"rint(2 * {effect_sql}) + 0", [label]),
            ]
        return slots + [
            InputSlot(name, f"double({_is_missing(name, name in self.fill_values)})")
            for name in self.flagged
        ]

    def places(self, label: str, features: Sequence[str]) -> list[int]:
        """Return the indices of the inputs that a label's model uses for the given features."""
        slots = enumerate(self.slots)
        return [
            index
            for index, slot in slots
            if slot.feature in features and label in slot.labels
        ]

    def encode(self, df: DataFrame, is_training: bool = False) -> DataFrame:
        """Return each row's key and labels, with its ``inputs`` as an array.

        Training rows get out-of-fold effects to prevent target leakage. Otherwise a rare category
        would reveal the labels of its own rows, and the trees would overfit to it.
        """
        fold = inner_fold() if is_training else F.lit(NUM_FOLDS)
        exprs = [slot.sql for slot in self.slots]
        flag_offset = len(self.slots) - len(self.flagged)
        numeric_exprs = exprs[: len(self.fill_values)]
        effect_exprs = exprs[len(self.fill_values) : flag_offset]
        # Two arrays pass through the joins much faster than one column per feature.
        df = df.selectExpr(
            "nplv",
            *LABELS,
            *[f"`{name}`" for name in self._categories],
            f"{_build_array_sql(numeric_exprs)} AS _numbers",
            f"{_build_array_sql(exprs[flag_offset:])} AS _flags",
        )
        # If the effects are too large to broadcast, each categorical column is scanned for hot keys.
        df = base_df = df if input_fits_broadcast(self.effects) else materialize(df)
        for index, name in enumerate(self._categories):
            join_key = {"_category": _category(name)}
            df = (
                HotKeys(base_df.withColumns(join_key), list(join_key))
                .join(df.withColumns(join_key), self.effects, "left")
                .withColumn(f"_effect_{index}", F.col("_effects")[fold])
                .drop("_effects")
            )
        inputs_sql = f"concat(_numbers, {_build_array_sql(effect_exprs)}, _flags)"
        return df.selectExpr("nplv", *LABELS, f"{inputs_sql} AS {INPUTS_COLUMN}")

    @property
    def _categories(self) -> list[str]:
        return [name for name in self.names if name not in self.fill_values]


def _build_array_sql(exprs: Sequence[str]) -> str:
    """Build a SQL array, wrapping the first element of a long array in an identity lambda.

    The lambda makes Spark split the projection's generated code into smaller methods. A single
    method would be too large for the JIT compiler and would be interpreted for every row.
    """
    if len(exprs) > MAX_EXPRESSIONS_PER_METHOD:
        exprs = [f"transform(array({exprs[0]}), it -> it)[0]", *exprs[1:]]
    return f"array({', '.join(exprs)})"


def _category(name: str) -> Column:
    return F.concat(F.lit(f"{name}="), f"`{name}`")


def _is_missing(name: str, is_numeric: bool) -> str:
    if is_numeric:
        return f"(abs(double(`{name}`)) < double('inf')) IS NOT TRUE"
    return f"`{name}` IS NULL"


def _mean(name: str) -> str:
    return f"coalesce(avg(double(`{name}`)), 0)"


def _compute_means(train: DataFrame) -> dict[str, float]:
    """Return each numeric feature's training mean, or 0 if it has no values."""
    names = numeric_inputs(train)
    (means,) = train.selectExpr(*map(_mean, names)).collect()
    return dict(zip(names, means))


def _compute_imputation_stats(train: DataFrame) -> tuple[dict[str, float], list[str]]:
    """Return the numeric means and the features with missing values, reading each column once."""
    names = model_inputs(train)
    numeric_names = numeric_inputs(train)

    def build_stats_sql(name: str) -> str:
        mean_sql = _mean(name) if name in numeric_names else "0D"
        return f"struct({mean_sql} AS mean, any({_is_missing(name, name in numeric_names)}) AS has_gaps)"

    def collect_stats(columns: Sequence[str]) -> Row:
        return train.selectExpr(*map(build_stats_sql, columns)).collect()[0]

    stats_rows = map_concurrently(
        train.sparkSession, collect_stats, batched(names, FEATURES_PER_SCAN)
    )
    stats = dict(zip(names, chain.from_iterable(stats_rows)))
    return {name: stats[name].mean for name in numeric_names}, [
        name for name in names if stats[name].has_gaps
    ]


def _effects(train: DataFrame) -> DataFrame:
    """Compute category effects in tolerance units: excluding each inner fold, then on all rows."""
    df = train.withColumn("_fold", inner_fold())
    folds = range(NUM_FOLDS + 1)
    aggregates = [
        F.expr(f"count_if(_fold != {fold}) AS rows_{fold}") for fold in folds
    ] + [
        F.expr(f"nvl(avg(IF(_fold != {fold}, {label}, NULL)), 0) AS {label}_{fold}")
        for fold, label in product(folds, LABELS)
    ]
    (global_stats,) = df.agg(*aggregates).collect()

    def build_effect_sql(fold: int, label: str) -> str:
        count_col = f"rows_{fold}"
        mean_col = f"{label}_{fold}"
        smoothed_sql = f"({mean_col} - double('{global_stats[mean_col]!r}')) * {count_col} / ({count_col} + {SMOOTHING_ROWS})"
        # Round off floating-point noise from parallel sums, which trees would otherwise split on.
        return f"round({smoothed_sql} / {TOLERANCES[label]}D, 6) AS {label}"

    fold_structs_sql = ", ".join(
        f"struct({', '.join(build_effect_sql(fold, label) for label in LABELS)})"
        for fold in folds
    )
    categories = F.explode(
        F.array(*map(_category, categorical_inputs(train))).cast("array<string>")
    )
    return materialize(
        df.select("_fold", *LABELS, categories.alias("_category"))
        .where("_category IS NOT NULL")
        .groupBy("_category")
        .agg(*aggregates)
        .selectExpr("_category", f"array({fold_structs_sql}) AS _effects")
    )
