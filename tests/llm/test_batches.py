"""Tests that rebatching preserves every row and never splits a group or a text."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from heatfeat.llm.batches import text_slices, rebatch_by_group, iter_word_chunks


@given(st.lists(st.none() | st.text(max_size=30)), st.integers(1, 60))
def test_slicing_preserves_texts(texts, slice_bytes):
    slices = text_slices(pa.array(texts, pa.string()), slice_bytes)
    assert [text for part in slices for text in part.to_pylist()] == [
        text or "" for text in texts
    ]


@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 5), st.integers(1, 12))
def test_rebatching_does_not_split_groups(keys, batch_rows, table_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    tables = [
        table["key"].to_pylist()
        for table in rebatch_by_group(batches, ["key"], table_rows)
    ]
    assert [key for table in tables for key in table] == keys
    assert sum(len(set(table)) for table in tables) == len(set(keys))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([b"a", b" ", b"bc\n"]), st.sampled_from([1, 65_535]))
    )
)
def test_chunking_does_not_split_words(runs):
    text = b"".join(part * count for part, count in runs)
    assert [word for chunk in iter_word_chunks(text) for word in chunk] == text.split()
