"""Tests for sharding against a dynamic programming search over all contiguous partitions."""

import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from heatfeat.llm import queries
from heatfeat.llm.sharding import minimax_partition, shard_documents, write_shards
from heatfeat.operators.frames import create_local_df
from heatfeat.sources.storage import SharedPath
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    prose,
    sample_folder,
    read_sample_rows,
    with_colliding_columns,
)


@cache
def least_maximum(sizes, shards):
    if shards == 1 or not sizes:
        return sum(sizes)
    splits = range(1, len(sizes) + 1)
    return min(
        max(sum(sizes[:split]), least_maximum(sizes[split:], shards - 1))
        for split in splits
    )


def shard_sizes(rows):
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize("seed, shards", [(1, 1), (2, 3), (3, 7), (4, 16), (5, 100)])
def test_minimizes_largest_shard_size(spark, seed, shards):
    rng = random.Random(seed)
    keys = {
        -(1 << 63),
        (1 << 63) - 1,
        *range(20),
        *(rng.getrandbits(62) for _ in range(40)),
    }
    groups = [(key, rng.choice([1, 7, 7, rng.randint(1, 90)])) for key in sorted(keys)]
    partitions = minimax_partition(
        create_local_df(spark, groups, "key long, size long"), shards, 16
    )
    sizes_by_partition = [
        [size for key, size in groups if part.low <= key <= part.high]
        for part in partitions
    ]
    sizes = tuple(size for _, size in groups)
    assert (
        len(partitions) <= shards
        and tuple(size for part in sizes_by_partition for size in part) == sizes
    )
    assert max(map(sum, sizes_by_partition)) == least_maximum(sizes, shards)


def test_sample_corpus_splits_into_sixteen_balanced_shards(spark):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_sample_rows("documents")
    }
    manifest_df = queries.shard_manifest(spark, sample_folder())
    rows = manifest_df.collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    sizes = shard_sizes(rows)
    assert (
        set(sizes) == set(range(16)) and max(sizes.values()) < 1.05 * sizes.total() / 16
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(manifest_df))


def test_isolates_hot_group_and_balances_remaining_shards(spark, strained, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(0, 30)] * 100,
        *(prose(n, 30) for n in range(1, 200)),
    ]
    docs = with_colliding_columns(make_documents(spark, texts))
    sharded_df = shard_documents(docs.union(docs), 8, lane_bytes=900)
    write_shards(sharded_df, SharedPath(spark, tmp_path / "s"))
    rows = spark.read.parquet(str(tmp_path / "s")).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        list(enumerate(texts)) * 2
    )
    (hot_shard, _), (_, second_largest_size), *_ = (
        sizes := shard_sizes(rows)
    ).most_common()
    assert {row.text for row in rows if row.shard == hot_shard} == {prose(0, 30)}
    assert second_largest_size < sizes.total() / 8 and {row.lane for row in rows} == {
        "extra"
    }


def test_preserves_custom_group_key_order(spark):
    docs = make_documents(spark, ["x"] * 12)
    sharded_df = shard_documents(docs, 3, group=F.expr("nullif(doc_id DIV 2, 0)"))
    assert [row.shard for row in sharded_df.orderBy("doc_id").collect()] == [0] * 4 + [
        1
    ] * 4 + [2] * 4


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(make_documents(spark, []), 4).collect() == []
