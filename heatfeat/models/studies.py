"""Candidate model comparison, feature set ablation and permutation importance."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatfeat.concurrency import map_concurrently
from heatfeat.evaluation.folds import SEED
from heatfeat.evaluation.metrics import hit_summary, with_hit_metrics
from heatfeat.features.table import model_inputs
from heatfeat.models.bins import Batch, in_batches
from heatfeat.models.boosting import HeatModels, estimate_fit_parallelism
from heatfeat.models.encoding import INPUTS_COLUMN
from heatfeat.models.growing import totals
from heatfeat.models.trees import Tree, predict_ensemble, make_split_predicate
from heatfeat.models.tuning import FINISHED, Tuned, winner
from heatfeat.models.validation import Fit, cross_validate
from heatfeat.operators.frames import create_local_df, union_all
from heatfeat.operators.running import with_range_partitioned_aggregates
from heatfeat.schemas import LABELS
from heatfeat.sources.storage import materialize

CANDIDATE_SCORES_SCHEMA = """candidate string, samples bigint, tst_mae double, c_mae double,
    hit_rate double, is_best boolean"""
FEATURE_SET_SCORES_SCHEMA = """feature_set string, fold int, features int, heats bigint, tst_mae double,
    c_mae double, hit_rate double"""
PERMUTATION_IMPORTANCE_SCHEMA = """label string, feature string, base_mae double, shuffled_mae double,
    importance double, rank_no int"""


def evaluate_candidates(
    candidates: Mapping[str, Tuned], holdout_df: DataFrame
) -> DataFrame:
    """Return each candidate's holdout MAE and hit rate, flagging the first with the top hit rate."""
    spark = holdout_df.sparkSession

    def score_candidate(name: str) -> tuple:
        summary_df = hit_summary(
            with_hit_metrics(candidates[name].models.score(holdout_df))
        )
        return (
            name,
            *summary_df.select("samples", "tst_mae", "c_mae", "hit_rate").first(),
        )

    scores = map_concurrently(spark, score_candidate, candidates)
    best = max(scores, key=lambda row: row[-1], default=None)
    return create_local_df(
        spark, [(*row, row is best) for row in scores], CANDIDATE_SCORES_SCHEMA
    )


def build_candidate_log(
    spark: SparkSession, candidates: Mapping[str, Tuned]
) -> DataFrame:
    """List the final settings and features per candidate and label, flagging unfinished trials."""
    rows = [
        (
            name,
            label,
            *astuple(winner(trials).settings),
            tuned.models.by_label[label].features,
        )
        + (any(trial.status != FINISHED for trial in trials),)
        for name, tuned in candidates.items()
        for label, trials in tuned.trials.items()
    ]
    schema = """candidate string, label string, depth int, step_size double, trees int,
        min_leaf_rows int, features array<string>, cut_short boolean"""
    return create_local_df(spark, rows, schema)


def cross_validate_feature_sets(
    extended_df: DataFrame, added_columns: Sequence[str], fit: Fit
) -> DataFrame:
    """Cross-validate a materialized table with and without ``added_columns``, on the same folds."""
    feature_sets = {"base": extended_df.drop(*added_columns), "extended": extended_df}

    def score_feature_set(name: str) -> DataFrame:
        return cross_validate(feature_sets[name], fit).select(
            F.lit(name).alias("feature_set"),
            "fold",
            F.lit(len(model_inputs(feature_sets[name]))).alias("features"),
            *["heats", "tst_mae", "c_mae", "hit_rate"],
        )

    return union_all(
        map_concurrently(
            extended_df.sparkSession,
            score_feature_set,
            feature_sets,
            estimate_fit_parallelism(extended_df),
        )
    )


def compute_permutation_importance(
    models: HeatModels, holdout_df: DataFrame
) -> DataFrame:
    """Compute, per label and feature, the increase in MAE when only that feature is permuted.

    The permutation is a cyclic shift: rows are ordered by a hash, and each takes the feature from
    the previous row. This needs only one join for all features, and no row keeps its own value.
    """
    names = models.encoder.names
    slots = models.encoder.slots
    hashed_df = models.encoder.encode(holdout_df).withColumns(
        {"circle": F.lit(1), "lot": F.xxhash64(F.lit(SEED), "nplv")}
    )
    order_by = ["lot", *LABELS, INPUTS_COLUMN]
    indexed_df = materialize(
        with_range_partitioned_aggregates(
            hashed_df, ["circle"], order_by, sums=["circle"]
        )
    )
    shifted_df = indexed_df.selectExpr(
        "(circle_before + 1) % circle_total AS circle_before",
        f"{INPUTS_COLUMN} AS borrowed",
    )
    paired_df = indexed_df.join(shifted_df, "circle_before").select(
        F.concat(INPUTS_COLUMN, "borrowed"), F.array(*LABELS), F.lit(1)
    )
    indices_per_feature = [
        {i for i, slot in enumerate(slots) if slot.feature == name} for name in names
    ]
    compute_errors = partial(
        _compute_permutation_errors,
        [models.by_label[label].trees for label in LABELS],
        indices_per_feature,
    )
    rows = []
    for label, sums in zip(
        LABELS, totals(paired_df.rdd.mapPartitions(in_batches), compute_errors)
    ):
        base_mae, *permuted_maes = (sums[1:] / sums[0]).tolist()
        ranked = sorted(
            zip(names, permuted_maes), key=lambda pair: (base_mae - pair[1], pair[0])
        )
        rows += [
            (label, name, base_mae, permuted_mae, permuted_mae - base_mae, rank)
            for rank, (name, permuted_mae) in enumerate(ranked, start=1)
        ]
    return create_local_df(holdout_df.sparkSession, rows, PERMUTATION_IMPORTANCE_SCHEMA)


def _compute_permutation_errors(
    models: Sequence[Sequence[Tree]], features: Sequence[set[int]], batch: Batch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each label's row count and absolute error sums: baseline, then per permuted feature.

    Permuting a feature affects only the trees that split on it, so only those are re-evaluated.
    """
    inputs, labels, _ = batch
    (original, shifted), num_rows = np.split(inputs, 2), labels.shape[1]
    for label_index, trees in enumerate(models):
        residuals = labels[label_index] - predict_ensemble(
            trees, make_split_predicate(original), num_rows
        )
        sums = [num_rows, np.abs(residuals).sum()]
        for input_indices in features:
            permuted = [
                (shifted if i in input_indices else original)[i]
                for i in range(len(original))
            ]
            affected_trees = [
                tree
                for tree in trees
                if any(split.place in input_indices for split in tree.splits)
            ]
            delta = predict_ensemble(
                affected_trees, make_split_predicate(permuted), num_rows
            ) - predict_ensemble(
                affected_trees, make_split_predicate(original), num_rows
            )
            sums.append(np.abs(residuals - delta).sum())
        yield label_index, np.array(sums)
