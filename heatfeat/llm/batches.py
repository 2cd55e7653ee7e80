"""Arrow rebatching helpers that keep a task's memory use from growing with its input size."""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TEXT_CHUNK = re.compile(rb".{1,65536}\S*", re.DOTALL)


def text_slices(texts: pa.Array, slice_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``slice_bytes`` each; nulls become empty."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    starts = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:stop].fill_null("")


def utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes; nulls become empty."""
    for text_slice in text_slices(texts):
        yield from text_slice.cast(pa.large_binary()).to_pylist()


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split text into words about 64 KiB at a time, since a word list uses 10x the memory."""
    return (match[0].split() for match in _TEXT_CHUNK.finditer(text))


def assign_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return group IDs that increment on each key change. The table must be sorted by ``keys``."""
    key_changed = np.zeros(len(table), bool)
    for key in keys:
        values = table[key].to_numpy()
        key_changed[1:] |= values[1:] != values[:-1]
    return np.cumsum(key_changed)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int = 1 << 18
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` to about ``target_rows`` rows without splitting groups."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            table = pa.Table.from_batches(buffer)
            group_ids = assign_group_ids(table, keys)
            if last_group_start := int(np.searchsorted(group_ids, group_ids[-1])):
                yield table[:last_group_start]
            buffer = table[last_group_start:].to_batches()
            row_count = 0
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
