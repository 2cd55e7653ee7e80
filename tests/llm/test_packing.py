"""Tests that sequence packing round-trips token IDs and fills sequences efficiently."""

import math
import struct
import zlib
from collections import defaultdict
from itertools import pairwise
from statistics import correlation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatfeat.llm import queries, recipe, tokenizing
from heatfeat.llm.corpus import read_table
from heatfeat.llm.packing import best_two_fit, assemble_sequences, pack_documents
from heatfeat.llm.tokenizing import TextEncoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    prose,
    sample_folder,
    read_sample_rows,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(recipe.TOKENIZER))


@pytest.fixture(scope="module")
def encoder(spark):
    return recipe.sequence_encoder(spark)


def reference_token_ids(tokenizer, text):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    return struct.pack(f"<{len(ids)}I", *ids)


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(max_examples=1500, deadline=None)
@given(
    st.text() | st.text("aZsÉéßÿ×'.!<|> \ń 1") | st.sampled_from(EDGE_CASE_TEXTS[1:])
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, text):
    assert encoder(text.encode()) == reference_token_ids(tokenizer, text)


@pytest.mark.parametrize("name", [recipe.TOKENIZER, "byte_bpe_50k.json"])
def test_encoding_with_full_cache_matches_each_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 16)
    text = prose(1, 500).title()
    path = tokenizer_file(name)
    assert TextEncoder(spark, path, 1)(text.encode()) == reference_token_ids(
        Tokenizer.from_file(path), text
    )


def test_swapping_smallest_item_for_two_uses_fewer_bins_than_greedy():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [
        sorted(lengths[item] for item in items) for items in best_two_fit(lengths, 10)
    ]
    assert bins == [[2, 3, 5], [2, 4, 4]]


@given(st.lists(st.integers(1, 30), max_size=80))
def test_packs_each_item_once_within_bin_capacity(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= 30 for items in bins)


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, tokenizer):
    expected = []
    for row in read_sample_rows("documents"):
        token_bytes = reference_token_ids(tokenizer, row["text"])
        for piece_index, start in enumerate(range(0, len(token_bytes), 4 * 4096)):
            chunk = token_bytes[start : start + 4 * 4096]
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start // 4,
                    len(chunk) // 4,
                    zlib.crc32(chunk),
                )
            )
    packed_df = queries.packed_pieces(spark, sample_folder())
    assert get_physical_plan(packed_df).count("Exchange") == 1
    pieces = packed_df.collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


def test_edge_case_and_duplicate_rows_round_trip(spark, tokenizer, encoder):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(1, 5000),
        *(prose(n, n) for n in range(60)),
    ]
    docs = with_colliding_columns(make_documents(spark, texts))
    packed_df = pack_documents(docs.union(docs), encoder, capacity=64, pool_bytes=4000)
    pieces = packed_df.collect()
    sequences = {row[0]: row for row in assemble_sequences(packed_df).collect()}
    assert max(sequence_lengths(pieces)) == 64
    restored = [b""] * len(texts)
    for piece in sorted(pieces)[::2]:
        token_bytes = sequences[piece.sequence_id].ids[4 * piece.offset :]
        restored[piece.doc_id] += token_bytes[: 4 * piece.length]
    assert restored == [reference_token_ids(tokenizer, text) for text in texts]


def test_sequence_order_is_deterministic_and_independent_of_length_and_duplicates(
    spark, encoder
):
    docs = make_documents(spark, ["a " * (8 + i % 50) for i in range(600)])
    packed_df = pack_documents(docs.union(docs), encoder, capacity=64)
    pieces = packed_df.collect()
    assert (
        pack_documents(docs.union(docs).repartition(5), encoder, capacity=64).collect()
        == pieces
    )
    doc_ids_by_sequence = defaultdict(set)
    for piece in pieces:
        doc_ids_by_sequence[piece.sequence_id].add(piece.doc_id)
    overlaps = [
        bool(left & right) for left, right in pairwise(doc_ids_by_sequence.values())
    ]
    assert sum(overlaps) / len(overlaps) < 0.02
    first_pieces = [
        (piece.sequence_id, piece.length) for piece in pieces if piece.offset == 0
    ]
    assert abs(correlation(*zip(*first_pieces))) < 0.2


def test_large_files_are_not_read_for_planning(spark, encoder):
    docs = read_table(spark, sample_folder(), "documents")
    unreadable_df = docs.withColumn(
        "text", F.raise_error(F.col("source")).cast("string")
    )
    packed_df = pack_documents(unreadable_df, encoder, pool_bytes=4000)
    assert "RoundRobinPartitioning(3)" in get_physical_plan(packed_df)


def test_small_input_of_unknown_size_packs_into_one_sequence(spark, encoder):
    rdd = spark.sparkContext.parallelize([(doc_id, "a b") for doc_id in range(9)], 2)
    pieces = pack_documents(rdd.toDF("doc_id long, text string"), encoder).collect()
    assert sequence_lengths(pieces) == [27]


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_documents(make_documents(spark, []), encoder).collect() == []
