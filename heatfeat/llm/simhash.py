"""SimHash near-duplicate detection, using Golay-code blocking keys to find similar fingerprints.

Texts are read once. Fingerprints are deduplicated before the search, so exact duplicates add no
search cost. Distinct fingerprints are bucketed by the keys from :mod:`heatfeat.llm.golay`, which
have no false negatives, and candidate pairs are verified by Hamming distance. Each task emits one
edge per fingerprint instead of every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatfeat.llm.batches import (
    assign_group_ids,
    utf8_texts,
    rebatch_by_group,
    iter_word_chunks,
)
from heatfeat.llm.components import (
    EDGE_SCHEMA,
    union_edges,
    star_edges,
    with_component_ids,
)
from heatfeat.llm.corpus import pack_row_struct
from heatfeat.llm.golay import MAX_DISTANCE, fuzzy_keys
from heatfeat.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from heatfeat.operators.skew import lookup_join
from heatfeat.sources.storage import materialize

_HASH_SEED = 42

# For tiles up to this many rows, pairwise comparison is cheaper than another sort.
_SMALL_TILE_ROWS = 128


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half its shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased; every occurrence counts.
    A text shorter than ``shingle_words`` is one shingle, and a text without words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in utf8_texts(texts)], pa.int64()
        )

    return simhash(text)


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = 65_536,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``kept`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. Texts without words are duplicates of each other. A row with a null id is matched
    normally but never kept. ``block_rows`` bounds task memory and does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    hashed = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    nodes = materialize(hashed.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    components = with_component_ids(
        nodes, near_duplicate_edges(nodes, max_distance, block_rows)
    )
    return lookup_join(
        hashed, materialize(components.drop("first_id")), ["node"]
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.expr("(doc_id = component_id) IS TRUE").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Return the document that :func:`simhash_groups` keeps per component, with all its columns.

    If several rows share a kept id, the one whose text sorts first is returned.
    """
    kept_ids = simhash_groups(docs, **settings).where("kept").select("doc_id")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    kept_docs = docs.select("doc_id", pack_row_struct(docs)).join(
        kept_ids, "doc_id", "left_semi"
    )
    return kept_docs.withColumn("place", row_number).where("place = 1").select("row.*")


def near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Build edges between distinct fingerprints (``node``).

    The edges give the same connected components as all pairs within ``max_distance`` would.
    """
    keyed = fingerprints.select("node").mapInArrow(
        _emit_fuzzy_keys, "node long, key int, leads boolean"
    )
    return (
        replicate_to_tiles(keyed, ["key"], block_rows)
        .drop("block")
        .repartition("key", *TILE_COLUMNS)
        .sortWithinPartitions("key", *TILE_COLUMNS, F.desc("leads"))
        .mapInArrow(partial(_verify_candidates, max_distance), EDGE_SCHEMA)
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in iter_word_chunks(text.lower()):
        words += chunk
        shingles = zip(*(words[offset:] for offset in range(shingle_words)))
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(digests, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles, words = num_shingles + len(bits), words[len(bits) :]
    if words and not num_shingles:
        return _simhash(text, len(words))
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def _emit_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(fuzzy_keys(batch["node"].to_numpy())), ["node", "key", "leads"]
        )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter candidate pairs by Hamming distance and yield edges, vectorized across tiles."""
    for rows in rebatch_by_group(batches, ["key", *TILE_COLUMNS]):
        tile_ids = assign_group_ids(rows, ["key", *TILE_COLUMNS])
        hashes = rows["node"].to_numpy().view(np.uint64)
        nodes, indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        edges = []
        buffered_size = 0
        for left, right in candidate_pairs(
            tile_ids, hashes, rows["leads"].to_numpy(), max_distance
        ):
            if buffered_size > len(rows):
                roots = union_edges(roots, *np.hstack(edges))
                edges = []
                buffered_size = 0
            is_match = np.bitwise_count(hashes[left] ^ hashes[right]) <= max_distance
            edges.append(indices[np.stack([left[is_match], right[is_match]])])
            buffered_size += edges[-1].size
        if edges:
            yield star_edges(nodes, union_edges(roots, *np.hstack(edges)))


def candidate_pairs(
    tile_ids: np.ndarray, hashes: np.ndarray, is_leader: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs that cover each leader and all its near-duplicates in the same tile.

    Rows must be sorted by tile, leaders first. With billions of fingerprints every tile is large,
    so large tiles are subdivided by splitting the bits into ``max_distance + 1`` interleaved bands.
    By the pigeonhole principle, near-duplicate fingerprints match exactly in at least one band.
    """
    is_large = np.bincount(tile_ids)[tile_ids] > _SMALL_TILE_ROWS
    small_idx = np.flatnonzero(~is_large)
    large_idx = np.flatnonzero(is_large)
    yield from _pairs_within_runs(
        small_idx, np.diff(tile_ids[small_idx]) == 0, is_leader
    )
    for band in range(max_distance + 1):
        band_mask = np.uint64(
            sum(1 << bit for bit in range(band, 64, max_distance + 1))
        )
        order = large_idx[
            np.lexsort((hashes[large_idx] & band_mask, tile_ids[large_idx]))
        ]
        matches_next = (np.diff(tile_ids[order]) == 0) & (
            np.diff(hashes[order] & band_mask) == 0
        )
        yield from _pairs_within_runs(order, matches_next, is_leader)


def _pairs_within_runs(
    row_idx: np.ndarray, matches_next: np.ndarray, is_leader: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each leader with every later row in its run, one offset at a time."""
    matches_next = np.append(matches_next, False)
    cursors = np.flatnonzero(is_leader[row_idx])
    leaders = row_idx[cursors]
    while (has_next := matches_next[cursors]).any():
        leaders = leaders[has_next]
        cursors = cursors[has_next] + 1
        yield leaders, row_idx[cursors]
