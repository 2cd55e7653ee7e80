"""Near-duplicate detection for embeddings using tiled exact cosine similarity with early pruning.

Within a tile, unit vectors are rotated onto their principal axes so that the leading dimensions
hold most of the norm, and dot products are accumulated in that order. The contribution of the
remaining dimensions is bounded by the product of the two suffix norms, so a pair is pruned as soon
as it cannot reach the threshold, with no false negatives. Both the work and the number of tasks
grow quadratically with the distinct vectors per label, so labels should be cluster assignments.
"""

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.llm.components import EDGE_SCHEMA, union_edges, with_component_ids
from heatfeat.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from heatfeat.operators.skew import lookup_join
from heatfeat.sources.storage import materialize

_IS_COMPARABLE = """(
    label IS NOT NULL
    AND forall(embedding, x -> abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)
) IS TRUE"""

# Use a 128-bit hash as the join key for the results, to avoid shuffling the vectors again.
_DIGEST = (
    "struct(xxhash64(1, label, embedding), xxhash64(2, label, embedding)) AS digest"
)

# Maximum vector elements per block, so that memory use does not grow with dimensionality.
_BLOCK_VALUES = 1 << 21

# Number of bands the dimensions are split into. The upper bound is checked after each band.
_BANDS = 4

# Rows and columns of a tile compared at a time, sized so that their bounds fit in a core's cache.
_PATCH_ROWS, _PATCH_COLUMNS = 256, 512

# With this few candidates left in a patch, checking each pair is cheaper than another band.
_SMALL_PAIR_COUNT = 512


def embedding_groups(
    vectors_df: DataFrame, *, threshold: float = 0.93, block_rows: int = 65_536
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share a ``label`` and their ``embedding`` arrays have equal length
    and a cosine similarity of at least ``threshold``. ``n_links`` counts the other directly linked
    rows, including duplicates. ``component_id`` is the smallest id in the connected component, and
    that vector is marked ``kept``. Rows with a null label, or a vector that is null, empty, zero or
    has a null or non-finite element, have no links. A row with a null id is never kept.
    ``block_rows`` limits memory per task and does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, between -1 and 1")
    vectors_df = vectors_df.select("vec_id", "label", "embedding")
    valid_df = vectors_df.where(_IS_COMPARABLE)
    distinct_df = materialize(
        valid_df.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("embedding")}
        )
    )
    rows_per_block = F.expr(f"least({block_rows}, ceil({_BLOCK_VALUES} / width))")
    edges_df = materialize(
        replicate_to_tiles(
            distinct_df.drop("first_id"), ["label", "width"], rows_per_block
        )
        .groupBy("label", "width", *TILE_COLUMNS)
        .applyInArrow(
            lambda tile: _compare_tile(tile, threshold), f"{EDGE_SCHEMA}, others long"
        )
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("others").alias("others"))
    components_df = materialize(
        with_component_ids(distinct_df, edges_df.select("node", "root"))
        .join(degrees_df, "node", "left")
        .selectExpr(_DIGEST, "copies - 1 + nvl(others, 0) AS n_links", "component_id")
    )
    invalid_df = vectors_df.where(f"NOT {_IS_COMPARABLE}").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return (
        lookup_join(valid_df.selectExpr("vec_id", _DIGEST), components_df, ["digest"])
        .select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", F.expr("(vec_id = component_id) IS TRUE"))
    )


def similar_pairs(
    vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each patch's index pairs (row < column) whose cosine similarity meets the threshold.

    ``rows`` and ``columns`` are ascending indices into ``vectors``. Upper bounds are computed in
    single precision, with a margin for the worst-case rounding error. Pairs with inconclusive
    bounds are verified in double precision.
    """
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    factors = [
        (lhs[rows], rhs[columns])
        for lhs, rhs in _cosine_bound_factors(vectors / norms[:, None])
    ]
    margin = (vectors.shape[1] + 8 * _BANDS) * 2.0**-22
    for row_slice, col_slice in product(
        _slices(rows, _PATCH_ROWS), _slices(columns, _PATCH_COLUMNS)
    ):
        left, right = rows[row_slice], columns[col_slice]
        if right[-1] <= left[0]:
            continue
        bound_updates = (lhs[row_slice] @ rhs[col_slice].T for lhs, rhs in factors)
        bounds, bands_done = next(bound_updates), 1
        if right[0] <= left[-1]:
            bounds[right <= left[:, None]] = -np.inf
        is_candidate = bounds >= threshold - margin
        while (
            bands_done < len(factors)
            and np.count_nonzero(is_candidate) > _SMALL_PAIR_COUNT
        ):
            bounds += next(bound_updates)
            is_candidate = bounds >= threshold - margin
            bands_done = bands_done + 1
        candidate_idx = np.divmod(np.flatnonzero(is_candidate), len(right))
        left = left[candidate_idx[0]]
        right = right[candidate_idx[1]]
        is_match = (bounds[candidate_idx] >= threshold + margin) & (
            bands_done == len(factors)
        )
        unverified = np.flatnonzero(~is_match)
        for batch in _slices(unverified, _SMALL_PAIR_COUNT):
            i = left[unverified[batch]]
            j = right[unverified[batch]]
            cosines = np.vecdot(vectors[i], vectors[j]) / (norms[i] * norms[j])
            is_match[unverified[batch]] = cosines >= threshold
        if is_match.any():
            yield left[is_match], right[is_match]


def _cosine_bound_factors(
    unit_vecs: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield two factors per band of principal axes, whose product updates the cosine upper bound.

    The product adds the band's partial dot product and the bound on the remaining bands, and
    subtracts the previous bound on both. After the last band, the bound equals the cosine.
    """
    svd_input = (
        unit_vecs if len(unit_vecs) < unit_vecs.shape[1] else unit_vecs.T @ unit_vecs
    )
    rotated = unit_vecs @ np.linalg.svd(svd_input, full_matrices=False).Vh.T
    band_edges = np.unique(np.linspace(0, rotated.shape[1], _BANDS + 1).astype(int))
    prev_norms = np.zeros((len(unit_vecs), 1))
    for start, stop in pairwise(band_edges):
        suffix_norms = np.linalg.norm(rotated[:, stop:], axis=1, keepdims=True)
        yield tuple(
            np.hstack(
                [rotated[:, start:stop], suffix_norms, sign * prev_norms],
                dtype=np.float32,
            )
            for sign in (1, -1)
        )
        prev_norms = suffix_norms


def _slices(values: np.ndarray, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, len(values), size)]


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the tile-local component root and linked row count of each vector that has links."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    values = tile["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(tile), -1)
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    rows, columns = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in TILE_COLUMNS
    )
    roots = np.arange(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    for left, right in similar_pairs(vectors, rows, columns, threshold):
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        roots = union_edges(roots, left, right)
    return pa.table({"node": nodes, "root": nodes[roots], "others": degrees}).filter(
        degrees > 0
    )
