"""Pack documents into training sequences using best-two-fit bin packing.

A document is split only if it exceeds the sequence length. A single round-robin shuffle distributes
the pieces, so every task sees the length distribution of the whole corpus. Each task packs pools of
bounded size, leaving about one of the several thousand sequences in each pool partially filled.
"""

import math
import random
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, batched, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.llm.batches import text_slices, utf8_texts
from heatfeat.llm.corpus import stored_size
from heatfeat.llm.tokenizing import TextEncoder
from heatfeat.operators.frames import get_input_bytes
from heatfeat.settings import SHUFFLE_PARTITIONS

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PACKED_PIECE_ARROW_SCHEMA = pa.schema(
    [*_PIECE_ARROW_SCHEMA, ("sequence_id", pa.int64()), ("offset", pa.int64())]
)

# Memory overhead per piece, excluding token ids, and the batch size for Arrow conversion.
_PIECE_BYTES, _BATCH_PIECES = 400, 512

# A sequence id holds a per-task counter in this many low bits, and the partition id above them.
_SEQUENCE_BITS = 36

# Low-end estimate of the bytes of text per token.
_TEXT_BYTES_PER_TOKEN = 2

# The size Spark reports for an input without statistics.
_UNKNOWN_BYTES = (1 << 63) - 1


def pack_documents(
    docs_df: DataFrame,
    encoder: TextEncoder,
    *,
    capacity: int = 4096,
    pool_bytes: int = 64 << 20,
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``ids`` (in the encoder's binary format), ``sequence_id`` and ``offset``
    (token offset in the sequence, contiguous from 0). The rows of a sequence are adjacent and
    ordered. Null or empty text yields a piece with only the end token, and duplicate rows are each
    packed. A task buffers about ``pool_bytes`` of pieces at a time.

    Sequence ids are assigned in a seeded random order, so training can read them sequentially
    without seeing long documents first or copies of a document consecutively.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    docs_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    return (
        docs_df.mapInArrow(partial(_encode_and_split, encoder, capacity), _PIECE_SCHEMA)
        .repartition(
            _num_packing_tasks(
                docs_df, pool_bytes / encoder.id_bytes * _TEXT_BYTES_PER_TOKEN
            )
        )
        # Row order after a shuffle is nondeterministic, so sort to make task retries reproducible.
        .sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece", "ids")
        .mapInArrow(
            partial(_pack_pieces, capacity, pool_bytes),
            f"{_PIECE_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins of indices into ``lengths``, using the method of Friesen and Langston (1991).

    Each bin is filled greedily with the longest item that fits. If space remains, the smallest item
    is replaced by the best-fitting pair of pending items, provided that fills the bin further.
    The first item is never replaced, since it would just open another bin.
    """
    pending = _PendingItems(lengths, capacity)
    while pending.lengths:
        items, free_space = [], capacity
        while length := pending.longest(free_space):
            items.append(pending.take(length))
            free_space -= length
        smallest = lengths[items[-1]]
        if (
            free_space
            and len(items) > 1
            and sum(pair := pending.best_pair(free_space + smallest)) > smallest
        ):
            pending.put(items.pop(), smallest)
            items += map(pending.take, pair)
        yield items


class _PendingItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.lengths: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        self._counts = np.zeros(capacity + 1, np.int64)
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)
        self._counts[length] += 1

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        self._counts[length] -= 1
        return self._items[length].pop()

    def longest(self, free_space: int) -> int:
        """Return the largest pending length that fits in ``free_space``, or 0 if none does."""
        num_fitting = bisect_right(self.lengths, free_space)
        return self.lengths[num_fitting - 1] if num_fitting else 0

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths that best fill ``free_space``, preferring balance on ties."""
        available = np.flatnonzero(self._counts[:free_space])
        short = available[2 * available <= free_space][::-1]
        long = available[np.searchsorted(available, free_space - short, "right") - 1]
        totals = np.where((long > short) | (self._counts[short] > 1), short + long, 0)
        return (
            (int(long[totals.argmax()]), int(short[totals.argmax()]))
            if totals.any()
            else ()
        )


def _num_packing_tasks(docs_df: DataFrame, pool_text_bytes: float) -> int:
    """Return the task count, at most one per pool since each leaves a partially filled sequence."""
    max_tasks = int(docs_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    # Skip scanning the text if the file sizes already guarantee a full pool for every task.
    if max_tasks * pool_text_bytes <= get_input_bytes(docs_df) < _UNKNOWN_BYTES:
        return max_tasks
    text_bytes = docs_df.agg(F.sum(stored_size())).first()[0] or 1
    return min(math.ceil(text_bytes / pool_text_bytes), max_tasks)


def _encode_and_split(
    encoder: TextEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    id_bytes = encoder.id_bytes
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in text_slices(batch["text"]):
            pieces = []
            for ids, doc_id in zip(map(encoder, utf8_texts(texts)), doc_ids):
                for piece_idx, start in enumerate(
                    range(0, len(ids) // id_bytes, capacity)
                ):
                    chunk = ids[start * id_bytes : (start + capacity) * id_bytes]
                    pieces.append(
                        (doc_id, piece_idx, start, len(chunk) // id_bytes, chunk)
                    )
            yield pa.record_batch(list(zip(*pieces)), _PIECE_ARROW_SCHEMA)


def _pack_pieces(
    capacity: int, pool_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    sequence_ids = count(partition_id << _SEQUENCE_BITS)
    rng = random.Random(partition_id)

    def pack_pool(pool: list[dict]) -> Iterator[dict]:
        # Sorting made duplicates adjacent; without a shuffle they would land in the same sequence.
        rng.shuffle(pool)
        lengths = [piece["length"] for piece in pool]
        bins = list(best_two_fit(lengths, capacity))
        rng.shuffle(bins)
        for items, sequence_id in zip(bins, sequence_ids):
            for item, offset in zip(
                items, accumulate((lengths[i] for i in items), initial=0)
            ):
                yield pool[item] | {"sequence_id": sequence_id, "offset": offset}

    for pool in _iter_pools(batches, pool_bytes):
        for pieces in batched(pack_pool(pool), _BATCH_PIECES):
            yield pa.RecordBatch.from_pylist(pieces, _PACKED_PIECE_ARROW_SCHEMA)


def _iter_pools(
    batches: Iterator[pa.RecordBatch], pool_bytes: int
) -> Iterator[list[dict]]:
    """Yield pools of pieces. The same list is cleared and reused for each pool."""
    pool, buffered_bytes = [], 0
    for batch in batches:
        for start in range(0, len(batch), _BATCH_PIECES):
            chunk = batch.slice(start, _BATCH_PIECES)
            pool += chunk.to_pylist()
            buffered_bytes += chunk.nbytes + len(chunk) * _PIECE_BYTES
            if buffered_bytes >= pool_bytes:
                yield pool
                pool.clear()
                buffered_bytes = 0
    yield pool
