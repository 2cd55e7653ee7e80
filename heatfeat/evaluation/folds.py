"""Fold assignment and train/validation splits. All rows of a heat stay in the same fold."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatfeat.operators.frames import create_local_df

NUM_FOLDS = 5
SEED = 42

# Inner fold used as the validation set for hyperparameter search.
VALIDATION_FOLD = 0

# Heats are hashed into this many buckets, each small enough for one task to sort.
NUM_BUCKETS = 4_096


def assign_folds(
    df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign the distinct heats to folds whose sizes differ by at most one.

    Heats are ordered by a seeded hash, so the result depends only on the set of heats. Folds are
    assigned round-robin within each bucket in parallel, offset by the total size of earlier buckets.
    """
    heat_hash = F.xxhash64(F.lit(seed), "nplv")
    heats = (
        df.select("nplv")
        .distinct()
        .withColumn("pile", F.pmod(heat_hash, F.lit(NUM_BUCKETS)))
    )
    bucket_sizes = dict(sorted(heats.groupBy("pile").count().collect()))
    offsets = zip(bucket_sizes, accumulate(bucket_sizes.values(), initial=0))
    offsets_df = create_local_df(
        df.sparkSession, offsets, "pile bigint, dealt_before bigint"
    )
    row_index = (
        F.row_number().over(Window.partitionBy("pile").orderBy(heat_hash, "nplv")) - 1
    )
    fold = ((F.col("dealt_before") + row_index) % num_folds).cast("int")
    return heats.join(F.broadcast(offsets_df), "pile").select(
        "nplv", fold.alias("fold")
    )


def modulo_fold(num_folds: int = NUM_FOLDS) -> Column:
    """Return an easily reproducible fold index: the heat number modulo ``num_folds``."""
    return F.pmod("nplv", F.lit(num_folds)).cast("int")


def holdout_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and holdout sets, holding out heat numbers divisible by five."""
    is_holdout = modulo_fold() == 0
    return df.where(~is_holdout), df.where(is_holdout)


def inner_fold(seed: int = SEED) -> Column:
    """Hash each heat into one of five folds for use within a fit, independent of the outer folds."""
    return F.pmod(
        F.xxhash64(F.lit(f"validation {seed}"), "nplv"), F.lit(NUM_FOLDS)
    ).cast("int")


def validation_split(df: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Split off one inner fold as the validation set for hyperparameter search."""
    is_validation = inner_fold(seed) == VALIDATION_FOLD
    return df.where(~is_validation), df.where(is_validation)
