"""Gradient-boosted tree regressors for endpoint temperature and endpoint carbon."""

import json
import logging
import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import accumulate, chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.concurrency import once, run_concurrently, map_concurrently
from heatfeat.evaluation.folds import (
    NUM_FOLDS,
    VALIDATION_FOLD,
    inner_fold,
    validation_split,
)
from heatfeat.evaluation.metrics import TOLERANCES, HitRateEvaluator
from heatfeat.functions.statistics import WEIGHT
from heatfeat.models.bins import Batch, marked_rows, read_batches
from heatfeat.models.encoding import INPUTS_COLUMN, Encoder
from heatfeat.models.growing import BinnedRows, Limits, Step, totals
from heatfeat.models.trees import (
    Split,
    Tree,
    predict_ensemble,
    to_column_major,
    make_split_predicate,
)
from heatfeat.schemas import LABELS
from heatfeat.sources.storage import SharedPath, scratch_scope

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Schema of the prediction output, which has one row per heat.
PREDICTION_SCHEMA = "nplv bigint, tst double, c double"

LOSSES = {"absolute": np.abs, "squared": np.square}

# Bounds on the number of rows that one task encodes and sorts.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 1_000_000

# Each task in a pass sends its own histograms, so tasks with fewer rows aren't worth the overhead.
SCAN_ROWS_PER_TASK = 60_000

# Rows per core at which training saturates the cluster; more concurrent fits only use more memory.
# A fit's tasks run for only part of each pass, so several fits can share a core.
CORE_SATURATION_ROWS = 3 * SCAN_ROWS_PER_TASK

# Splits that shift predictions by less than this fraction of the hit tolerance fit rounding noise.
NEGLIGIBLE_FRACTION = 1e-4


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a gradient-boosted tree regressor with squared loss.

    Beyond depth 1, each level of each tree takes a pass over the rows, so shallow trees are much
    cheaper. The step size scales the gradient, which is twice the residual, so 0.5 is a full step.
    """

    depth: int = 2
    step_size: float = 0.2
    trees: int = 50
    min_leaf_rows: int = 10

    def steps(self) -> list[Step]:
        """Return a block's steps: the first tree fits the residual, and the rest the gradient."""
        if (
            self.depth < 0
            or min(self.trees, self.min_leaf_rows) < 1
            or not 0 < self.step_size <= 1
        ):
            raise ValueError(f"no trees can be grown with {self}")
        return [Step(1, 1), *[Step(2, self.step_size)] * (self.trees - 1)]


@dataclass(frozen=True)
class LabelModel:
    """The regressor for one label: its features and an additive ensemble of tree blocks.

    Each block is fitted on the residuals of the previous blocks. A model with no blocks predicts 0.
    """

    label: str
    features: Sequence[str]
    blocks: Sequence[Sequence[Tree]] = ()

    @property
    def trees(self) -> list[Tree]:
        return list(chain.from_iterable(self.blocks))

    def plus(self, block: Sequence[Tree]) -> "LabelModel":
        return LabelModel(self.label, self.features, [*self.blocks, block])


@dataclass(frozen=True)
class HeatModels:
    """Both fitted models and the encoder needed to score a feature table."""

    encoder: Encoder
    by_label: Mapping[str, LabelModel]

    def score(self, table: DataFrame) -> DataFrame:
        """Return each row's key and labels, with ``pred_tst`` and ``pred_c``."""
        return self.score_inputs(self.encoder.encode(table))

    def score_inputs(self, rows: DataFrame) -> DataFrame:
        """Replace the ``inputs`` column of encoded rows with ``pred_tst`` and ``pred_c``."""
        ensembles = {
            f"pred_{label}": model.trees for label, model in self.by_label.items()
        }
        num_inputs = len(self.encoder.slots)

        @F.arrow_udf(", ".join(f"{name} double" for name in ensembles))
        def predict(inputs: pa.Array) -> pa.Array:
            predicate = make_split_predicate(to_column_major(inputs, num_inputs))
            predictions = [
                predict_ensemble(trees, predicate, len(inputs))
                for trees in ensembles.values()
            ]
            return pa.StructArray.from_arrays(predictions, list(ensembles))

        scored_df = rows.withColumn("_predicted", predict(INPUTS_COLUMN))
        return scored_df.select("*", "_predicted.*").drop(INPUTS_COLUMN, "_predicted")

    def predict(self, table: DataFrame) -> DataFrame:
        """Return one row per heat with its predicted ``tst`` and ``c``."""
        return average_predictions(self.score(table))

    def evaluate(self, table: DataFrame) -> dict[str, float]:
        """Return the hit rate on a labelled table as the ``business`` metric."""
        return compute_business_metrics(self.score(table))

    def save(self, model_dir: SharedPath) -> None:
        """Write the category effects, and ``models.json`` with the features and the trees."""
        models = [vars(model) for model in self.by_label.values()]
        self.encoder.effects.write.parquet(str(model_dir / "effects"))
        encoder_state = {
            attr: getattr(self.encoder, attr)
            for attr in ("names", "fill_values", "flagged")
        }
        payload = {"encoder": encoder_state, "models": models}
        (model_dir / "models.json").write_text(
            json.dumps(payload, indent=1, ensure_ascii=False)
        )

    @classmethod
    def load(cls, model_dir: SharedPath) -> "HeatModels":
        """Load models written by :meth:`save`."""

        def deserialize_model(model: dict) -> LabelModel:
            blocks = [
                [
                    Tree([Split(*split) for split in splits], values)
                    for splits, values in block
                ]
                for block in model["blocks"]
            ]
            return LabelModel(model["label"], model["features"], blocks)

        payload = json.loads((model_dir / "models.json").read_text())
        if any(isinstance(model["blocks"], int) for model in payload["models"]):
            raise ValueError(
                f"the models in {model_dir} have an earlier format; fit them again"
            )
        models = map(deserialize_model, payload["models"])
        effects_df = model_dir.spark.read.parquet(str(model_dir / "effects"))
        encoder = Encoder(**payload["encoder"], effects=effects_df)
        return cls(encoder, {model.label: model for model in models})

    @staticmethod
    def fit_once(model_dir: SharedPath, fit: Callable[[], "HeatModels"]) -> None:
        """Fit models and save them to ``model_dir``, unless an earlier run already did."""
        with scratch_scope():
            model_dir.publish_once(lambda staging_dir: fit().save(staging_dir))


def compute_business_metrics(scored_df: DataFrame) -> dict[str, float]:
    """Return the hit rate of scored rows as the ``business`` metric."""
    return {"business": HitRateEvaluator().evaluate(scored_df)}


def average_predictions(scored_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Average predictions per heat, since duplicate records can give a heat several rows."""
    means = [F.avg(f"pred_{label}").alias(label) for label in LABELS]
    return scored_df.groupBy("nplv", *extra_keys).agg(*means)


@dataclass
class Examples:
    """Deduplicated rows of key, labels and inputs, weighted by their occurrence counts.

    ``batches`` holds the same rows as an RDD, tagged by inner fold; only rows in ``folds`` are used.
    Data cached for training and evaluation passes is released by ``cleanup``.
    """

    rows: DataFrame
    encoder: Encoder
    batches: RDD
    cleanup: ExitStack
    folds: Sequence[int] = range(NUM_FOLDS)
    is_empty: Callable[[], bool] = field(init=False, repr=False)
    _to_fit: Callable[[], BinnedRows] = field(init=False, repr=False)
    _to_judge: Callable[[], RDD] = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.is_empty = once(lambda: not self._batches().count())
        self._to_fit, self._to_judge = once(self._bin), once(self._keep_batches)

    def split(self) -> tuple["Examples", "Examples"]:
        """Apply :func:`validation_split` without re-encoding or re-reading any rows."""
        train_df, validation_df = validation_split(self.rows)
        train_folds = [fold for fold in self.folds if fold != VALIDATION_FOLD]
        return (
            replace(self, rows=train_df, folds=train_folds),
            replace(self, rows=validation_df, folds=[VALIDATION_FOLD]),
        )

    def grow(self, model: LabelModel, settings: TreeSettings) -> LabelModel:
        """Return the model extended with a new block of trees fitted on these rows."""
        min_gain = (NEGLIGIBLE_FRACTION * TOLERANCES[model.label]) ** 2
        input_indices = self.encoder.places(model.label, model.features)
        limits = Limits(input_indices, settings.min_leaf_rows, min_gain)
        label_index = LABELS.index(model.label)
        steps = settings.steps()
        return model.plus(
            self._to_fit().grow(label_index, model.trees, settings.depth, steps, limits)
        )

    def errors(self, model: LabelModel, loss: str) -> list[float]:
        """Return the mean ``absolute`` or ``squared`` error after each tree of the last block."""
        *previous_blocks, last_block = model.blocks
        label_index = LABELS.index(model.label)
        loss_fn = LOSSES[loss]

        def sum_batch_losses(batch: Batch) -> Iterator[tuple[int, np.ndarray]]:
            inputs, labels, weights = batch
            predicate = make_split_predicate(inputs)
            sums = [weights.sum()]
            residuals = labels[label_index] - predict_ensemble(
                chain(*previous_blocks), predicate, len(weights)
            )
            predictions = np.zeros(len(weights))
            for tree in last_block:
                predictions += tree.predict(predicate)
                sums.append((weights * loss_fn(residuals - predictions)).sum())
            yield 0, np.array(sums)

        (sums,) = totals(self._to_judge(), sum_batch_losses)
        return (sums[1:] / sums[0]).tolist()

    def per_label(self, func: Callable[[LabelModel], Result]) -> dict[str, Result]:
        """Run ``func`` for both labels concurrently, each on an empty model with all features."""
        empty_models = [LabelModel(label, self.encoder.names) for label in LABELS]
        return dict(
            zip(LABELS, map_concurrently(self.rows.sparkSession, func, empty_models))
        )

    def importances(self, model: LabelModel, trees: int) -> dict[str, float]:
        """Return normalized feature importances over the blocks holding the first ``trees`` trees.

        The model must have been fitted on these rows. Blocks are weighted by explained variance,
        and a feature's importance is summed over all inputs derived from it.
        """
        offsets = accumulate(map(len, model.blocks), initial=0)
        blocks = [
            block for block, offset in zip(model.blocks, offsets) if offset < trees
        ]
        slots = self.encoder.slots
        input_indices = self.encoder.places(model.label, model.features)
        gains = Counter({slots[index].feature: 0.0 for index in input_indices})
        for block, variance in zip(blocks, self._to_fit().variances(blocks)):
            splits = [split for tree in block for split in tree.splits]
            block_gain = sum(split.gain for split in splits)
            for split in splits:
                gains[slots[split.place].feature] += split.gain / block_gain * variance
        return {name: gain / (gains.total() or 1) for name, gain in gains.items()}

    def _batches(self) -> RDD:
        return marked_rows(self.batches, self.folds)

    def _bin(self) -> BinnedRows:
        return self.cleanup.enter_context(closing(BinnedRows(self._batches())))

    def _keep_batches(self) -> RDD:
        batches = self._batches().persist(StorageLevel.MEMORY_AND_DISK)
        self.cleanup.callback(batches.unpersist)
        return batches


@contextmanager
def examples(table: DataFrame, encoder: Encoder | None = None) -> Iterator[Examples]:
    """Encode a materialized feature table once and cache it for the duration of a ``with`` block.

    By default the encoder is fitted on the same table. Rows are partitioned and sorted by content,
    so training is deterministic regardless of the input layout or of recomputed partitions.
    """
    spark = table.sparkSession
    is_training = encoder is None
    num_rows, encoder = run_concurrently(
        spark, table.count, lambda: encoder or Encoder.fit(table)
    )
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // MIN_PARTITION_ROWS
    )
    min_tasks = max(1, math.ceil(num_rows / MAX_PARTITION_ROWS))
    num_tasks = max(
        min_tasks, min(useful_parallelism, math.ceil(num_rows / SCAN_ROWS_PER_TASK))
    )
    dedup_columns = ["nplv", *LABELS, INPUTS_COLUMN]
    weighted_df = (
        encoder.encode(table, is_training)
        .repartition(
            num_tasks * max(1, useful_parallelism // num_tasks), *dedup_columns
        )
        .groupBy(*dedup_columns)
        .agg(F.count("*").alias(WEIGHT))
        .sortWithinPartitions(*dedup_columns)
    )
    fold_tagged_df = weighted_df.select(
        INPUTS_COLUMN, F.array(*LABELS, inner_fold()), WEIGHT
    )
    with ExitStack() as cleanup:
        batches = read_batches(fold_tagged_df.coalesce(num_tasks)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        cleanup.callback(batches.unpersist)
        yield Examples(weighted_df, encoder, batches, cleanup)


def fit_models(train: DataFrame, settings: TreeSettings = TreeSettings()) -> HeatModels:
    """Fit both models on all features of a materialized table, with fixed hyperparameters."""
    if train.isEmpty():
        return build_empty_models(train)
    with examples(train) as data:
        return HeatModels(
            data.encoder, data.per_label(lambda model: data.grow(model, settings))
        )


def estimate_fit_parallelism(train: DataFrame) -> int:
    """Estimate how many fits to run concurrently on subsets of a materialized feature table."""
    num_cores = train.sparkSession.sparkContext.defaultParallelism
    return math.ceil(num_cores * CORE_SATURATION_ROWS / max(train.count(), 1))


def build_empty_models(train: DataFrame) -> HeatModels:
    """Build models with no trees, the fallback for an empty training table."""
    log.warning("There are no labelled heats to learn from; every prediction will be 0")
    encoder = Encoder.fit(train)
    return HeatModels(
        encoder, {label: LabelModel(label, encoder.names) for label in LABELS}
    )
