"""Test block-wise token counting in flat files against a whole-file reference."""

import random
import uuid
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from heatfeat.llm.recipe import TOKENIZER, flat_file_encoder
from heatfeat.llm.token_files import count_tokens, write_token_files
from heatfeat.llm.tokenizing import TextEncoder, tokenizer_file
from heatfeat.sources.storage import SharedPath
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_colliding_columns,
)

END_TOKEN_ID = 49407


def reference_counts(name, token_ids, trailing_bytes):
    end_offsets = [
        offset for offset, token in enumerate(token_ids) if token == END_TOKEN_ID
    ]
    has_tail = trailing_bytes or (token_ids and token_ids[-1] != END_TOKEN_ID)
    bounds = zip([-1, *end_offsets], end_offsets + [len(token_ids)] * bool(has_tail))
    return [
        (name, n, a + 1, b - a - 1, b < len(token_ids))
        for n, (a, b) in enumerate(bounds)
    ]


def local(spark, folder):
    return str(folder)


def mounted(spark, folder):
    """Mount the folder with ViewFS and return a URI that only Hadoop can resolve."""
    mount_table = uuid.uuid4().hex
    config_key = f"fs.viewfs.mounttable.{mount_table}.link./tokens"
    spark._jsc.hadoopConfiguration().set(config_key, folder.as_uri())
    return f"viewfs://{mount_table}/tokens"


@pytest.mark.parametrize(
    "store, id_bytes, block_tokens",
    [(local, 2, 1), (local, 4, 7), (local, 2, 1000), (mounted, 4, 7)],
)
def test_documents_are_merged_across_block_boundaries(
    spark, strained, tmp_path, store, id_bytes, block_tokens
):
    # Synthetic token IDs. Two files are deliberately truncated in the middle of an ID.
    random_ids = random.Random(1).choices(
        [END_TOKEN_ID, 0, 0xFF00, 0x00C0], [1, 4, 4, 4], k=300
    )
    files = {
        "random.bin": (random_ids, b""),
        "long one 50%.bin": ([5] * 90 + [END_TOKEN_ID, END_TOKEN_ID] + [6] * 40, b""),
        "ends.bin": ([END_TOKEN_ID] * 15, b""),
        "on_the_edge.bin": (([1] * 6 + [END_TOKEN_ID]) * 2, b"\x01"),
        "no_end.bin": ([3] * 14, b""),
        "stub.bin": ([], b"\x01"),
        "empty.bin": ([], b""),
    }
    for name, (token_ids, trailing_bytes) in files.items():
        (tmp_path / name).write_bytes(
            np.array(token_ids, f"<u{id_bytes}").tobytes() + trailing_bytes
        )
    (tmp_path / "_unfinished-lost.bin").write_bytes(b"\0" * 8)
    folder = store(spark, tmp_path)
    counts_df = count_tokens(
        spark, folder, END_TOKEN_ID, id_bytes=id_bytes, block_tokens=block_tokens
    )
    expected = [
        row
        for name, content in files.items()
        for row in reference_counts(name, *content)
    ]
    assert sorted(
        (Path(row.path).name, *row[1:]) for row in counts_df.collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, prose(1, 20_000), prose(2, 30)]]
)
def test_written_token_counts_match_tokenizer(spark, tmp_path, texts):
    encoder = flat_file_encoder(spark)
    docs = with_colliding_columns(make_documents(spark, texts))
    manifest_df = write_token_files(
        docs.union(docs), encoder, SharedPath(spark, tmp_path)
    )
    counts_df = count_tokens(spark, str(tmp_path), END_TOKEN_ID, block_tokens=5000)
    actual = (
        counts_df.join(manifest_df, ["path", "ordinal"], "full")
        .select("doc_id", "n_tokens")
        .collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    tokenizer.encode_special_tokens = True
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert sorted(actual) == sorted(list(enumerate(expected)) * 2)


def test_end_id_in_text_raises_and_leaves_no_files(spark, tmp_path):
    encoder = TextEncoder(spark, tokenizer_file(TOKENIZER), end_id=320)
    folder = SharedPath(spark, tmp_path)
    with pytest.raises(PythonException, match="occurs in a text"):
        write_token_files(make_documents(spark, ["a"]), encoder, folder)
    assert folder.children() == []
