"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's replica
count is drawn from a Poisson distribution with that mean, so the weights hold in expectation and
documents are sampled independently. All draws are hash-based, so the result is deterministic across
partitionings and task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatfeat.llm.corpus import pack_row_struct, stored_size, uniform
from heatfeat.operators.frames import create_local_df
from heatfeat.operators.skew import lookup_join
from heatfeat.settings import SHUFFLE_PARTITIONS
from heatfeat.sources.storage import materialize

# Inverse CDF sampling handles means up to _DRAW_MEAN, where the probability of a count above
# _DRAW_TERMS is below double precision. Larger means use a sum of draws, which is also Poisson.
_DRAW_MEAN, _DRAW_TERMS = 4, 32

# Documents with a sampling rate above this are replicated across several tasks.
_COPIES_PER_TASK = 4096

_OUTPUT_COLUMNS = ("target_weight", "rate", "replica", "shuffle_key")


def mix_sources(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target weight, and shuffle the result.

    ``weights`` are relative shares of the output ``size``, which defaults to bytes. Sources without
    a weight are dropped, and the weight of an empty source is redistributed. If ``weights`` is
    omitted, each source is weighted by its size raised to ``exponent``, which downweights large
    sources. The output is about ``epochs`` times the input size. A null source is its own group, a
    null size counts as 0, and rows with equal or null ``doc_id`` values draw the same count.

    Adds the source's ``target_weight`` and ``rate``, a ``replica`` number that identifies each copy
    of a document, and ``shuffle_key``, by which rows are sorted within and across partitions.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    # Wrap the join key in a struct to make it null-safe: null struct fields compare equal.
    source_key = F.struct(F.col("source").cast("string").alias("name")).alias("source")
    sizes_df = docs_df.groupBy(source_key).agg(
        F.sum(stored_size() if size is None else size).alias("size")
    )
    rates_df = _sampling_rates(
        materialize(sizes_df.where("size > 0")), weights, exponent, epochs
    )
    df = lookup_join(
        docs_df.select(
            pack_row_struct(docs_df, *_OUTPUT_COLUMNS), "doc_id", source_key
        ),
        rates_df,
        ["source"],
    )

    num_splits = F.ceil(F.col("rate") / _COPIES_PER_TASK)
    df = df.withColumn("share", F.explode(F.sequence(F.lit(0), num_splits - 1)))
    if not rates_df.where(num_splits > 1).isEmpty():
        df = df.where(num_splits == 1).union(
            df.where(num_splits > 1).repartition(
                _num_shuffle_partitions(docs_df), "doc_id", "share"
            )
        )
    num_replicas = poisson(
        F.col("rate") / num_splits, F.xxhash64("doc_id", "share", F.lit(seed))
    )
    replicas_df = (
        df.select("*", F.posexplode(F.array_repeat(F.lit(True), num_replicas)))
        .withColumn("replica", F.col("pos") * num_splits + F.col("share"))
        .withColumn(
            "shuffle_key", uniform(F.lit("order"), "doc_id", "replica", F.lit(seed))
        )
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    partition_id = F.floor(
        F.col("shuffle_key") * _num_shuffle_partitions(docs_df)
    ).cast("int")
    return (
        replicas_df.select("row.*", *_OUTPUT_COLUMNS)
        .repartitionById(_num_shuffle_partitions(docs_df), partition_id)
        .sortWithinPartitions("shuffle_key", "doc_id", "replica")
    )


def poisson(mean: Column, seed: Column) -> Column:
    """Draw a Poisson count with a positive ``mean``, deterministically from ``seed``."""
    num_draws = F.ceil(mean / _DRAW_MEAN)
    return F.aggregate(
        F.sequence(F.lit(1), num_draws),
        F.lit(0),
        lambda acc, draw: acc + poisson_quantile(mean / num_draws, uniform(seed, draw)),
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``, for a mean up to 4."""

    def make_state(remaining: Column, pmf: Column, count: Column) -> Column:
        return F.struct(
            remaining.alias("rest"), pmf.alias("chance"), count.alias("count")
        )

    def advance(acc: Column, count: Column) -> Column:
        next_state = make_state(
            acc["rest"] - acc["chance"], acc["chance"] * mean / count, count
        )
        return F.when(acc["rest"] >= acc["chance"], next_state).otherwise(acc)

    counts = F.sequence(F.lit(1), F.lit(_DRAW_TERMS))
    return F.aggregate(
        counts, make_state(probability, F.exp(-mean), F.lit(0)), advance
    )["count"]


def _sampling_rates(
    sizes_df: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("size", exponent))
    else:
        pairs = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_local_df(
            sizes_df.sparkSession, pairs, "name string, weight double"
        )
        weighted_df = sizes_df.join(
            weights_df, F.col("source.name").eqNullSafe(F.col("name")), "left"
        )
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = F.col("weight") / (total_weight or 1.0)
    rate = target_weight * (epochs * (total_size or 0)) / F.col("size")
    rates_df = weighted_df.select(
        "source", target_weight.alias("target_weight"), rate.alias("rate")
    )
    return materialize(rates_df.where("rate > 0"))


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
