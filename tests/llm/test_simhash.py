"""Test SimHash groups against a brute-force reference and check the Golay key guarantees."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from heatfeat.llm import golay, queries
from heatfeat.llm.components import with_component_ids
from heatfeat.llm.simhash import (
    candidate_pairs,
    near_duplicate_edges,
    drop_near_duplicates,
    simhash_groups,
)
from heatfeat.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from heatfeat.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    sample_folder,
    read_sample_rows,
    reference_connected_components,
    with_colliding_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    roots = reference_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{bits:016x}", roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, bits in fingerprints.items()
    ]


@settings(max_examples=1500, deadline=None)
@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=4))
def test_close_fingerprints_share_key_with_at_least_one_leader(
    fingerprint, flipped_bits
):
    neighbour = fingerprint ^ sum(1 << bit for bit in flipped_bits)
    left_keys, right_keys = (
        dict(zip(*golay.fuzzy_keys(np.array([value], np.uint64).view(np.int64))[1:]))
        for value in (fingerprint, neighbour)
    )
    assert any(
        left_keys[key] or right_keys[key]
        for key in left_keys.keys() & right_keys.keys()
    )


def test_words_one_bit_apart_share_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 50_000, np.int32)
    indices = golay.codeword_indices(words)
    assert set((indices >= 0).sum(axis=1)) == {1, 6} and indices.max() == 4095
    for bit in range(23):
        flipped_indices = golay.codeword_indices(words ^ 1 << bit)
        assert (
            (
                (indices[:, :, None] == flipped_indices[:, None])
                & (flipped_indices[:, None] >= 0)
            )
            .any((1, 2))
            .all()
        )


def test_sample_corpus_matches_brute_force(spark):
    expected = reference_groups(
        {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    )
    assert sorted(
        queries.simhash_duplicates(spark, sample_folder()).collect()
    ) == sorted(expected)


def test_edge_case_long_and_duplicate_rows_match_brute_force(spark, strained):
    near_duplicates = [f"{prose(1, 600)} edit {i}" for i in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[prose(2, 50).upper()] * 25,
        prose(2, 50),
        prose(3, 70_000),
    ]
    docs = with_colliding_columns(make_documents(spark, texts))
    expected = reference_groups(dict(enumerate(texts)))
    assert sorted(simhash_groups(docs.union(docs), block_rows=4).collect()) == sorted(
        expected * 2
    )


@pytest.mark.parametrize("max_distance", [2, 4])
def test_clustered_fingerprint_components_match_brute_force(spark, max_distance):
    rng, fingerprints = random.Random(5), set()
    for _ in range(40):
        cluster = [rng.getrandbits(64)]
        for _ in range(rng.choice([3, 30])):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            cluster.append(rng.choice(cluster) ^ flip_mask)
        fingerprints |= {bits - (1 << 63) for bits in cluster}
    nodes_df = create_local_df(spark, zip(fingerprints), "node long")
    distances = {
        (a, b): ((a ^ b) % 2**64).bit_count() for a, b in combinations(fingerprints, 2)
    }
    expected_edges = [
        pair for pair, distance in distances.items() if distance <= max_distance
    ]
    actual_edges = near_duplicate_edges(nodes_df, max_distance, block_rows=3).collect()
    assert reference_connected_components(
        fingerprints, actual_edges
    ) == reference_connected_components(fingerprints, expected_edges)


@pytest.mark.parametrize("max_distance", [0, 1, 4])
def test_large_tiles_prune_candidates_without_missing_close_pairs(max_distance):
    rng = np.random.default_rng(3)
    tiles = np.repeat(np.arange(4), [1500, 1, 40, 1500])
    fingerprints = (
        rng.integers(0, 1 << 42, 700, np.uint64)[rng.integers(0, 700, len(tiles))] << 22
    )
    for _ in range(2):
        fingerprints ^= np.uint64(1) << rng.integers(22, 64, len(tiles), np.uint64)
    is_leader = np.arange(len(tiles)) < 2500
    pair_batches = candidate_pairs(tiles, fingerprints, is_leader, max_distance)
    candidates = {pair for left, right in pair_batches for pair in zip(left, right)}
    is_eligible = np.triu(tiles[:, None] == tiles, 1) & is_leader[:, None]
    is_close = is_eligible & (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    assert is_close.any() and set(zip(*np.nonzero(is_close))) <= candidates
    assert len(candidates) < is_eligible.sum() / 30


def test_connected_components_handle_path_and_star_graphs_across_tasks(spark, strained):
    path = random.Random(2).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199)), (70, 70)]
    nodes_df = spark.range(200).selectExpr("id AS node", "1000 - id AS first_id")
    result_df = with_component_ids(
        nodes_df, create_local_df(spark, edges, "node long, root long")
    )
    expected = reference_connected_components(
        range(801, 1001), [(1000 - a, 1000 - b) for a, b in edges]
    )
    assert sorted(result_df.select("first_id", "component_id").collect()) == sorted(
        expected.items()
    )


def test_skewed_bucket_is_split_into_bounded_tiles(spark):
    df = spark.range(3000).selectExpr("id AS node", "IF(id < 1000, 0, id) AS key")
    tile_counts_df = (
        replicate_to_tiles(df, ["key"], 100).groupBy("key", *TILE_COLUMNS).count()
    )
    sizes = [row["count"] for row in tile_counts_df.collect()]
    assert max(sizes) < 300 and len(sizes) == 2000 + 55


@pytest.mark.parametrize("buckets, copies", [(1, 5), (30, 1)])
def test_buckets_are_replicated_only_enough_to_fill_partitions(spark, buckets, copies):
    df = spark.range(300_000).selectExpr("id AS node", f"id % {buckets} AS key")
    assert replicate_to_tiles(df, ["key"], 65_536).count() == 300_000 * copies


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    texts = [prose(1, 2000) + " tail", prose(1, 2000), prose(2, 40), None, ""]
    docs = with_colliding_columns(make_documents(spark, texts))
    deduplicated_df = drop_near_duplicates(docs.union(docs))
    assert sorted(deduplicated_df.collect()) == sorted(
        docs.where("doc_id IN (0, 2, 3)").collect()
    )


def test_rejects_max_distance_above_golay_guarantee(spark):
    with pytest.raises(ValueError):
        simhash_groups(make_documents(spark, []), max_distance=5)
