"""Write flat token files and count the tokens per document in them.

A flat file contains only little-endian token ids, with an end-of-document (EOD) id after each
document. It has no index. To count tokens, files are split into blocks that are scanned for the EOD
id independently. A prefix scan over the block summaries then gives each block the number of earlier
documents and the offset where the last one ended, which handles documents that span blocks.

Tasks read individual blocks through ``pyarrow.fs``, so files can be any size. On file systems that
only Spark can open, they fall back to reading whole files with Spark's reader, which rejects files
over 2 GB. Writing always requires ``pyarrow.fs``.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatfeat.llm.batches import text_slices, utf8_texts
from heatfeat.llm.tokenizing import TextEncoder
from heatfeat.operators.running import with_running_aggregates
from heatfeat.settings import SHUFFLE_PARTITIONS
from heatfeat.sources.storage import SharedPath, materialize

_STAGING_PREFIX = "_unfinished-"
_MANIFEST_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "path": pa.string(), "ordinal": pa.int64()}
)
_BLOCK_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "block": pa.int64(),
        "ends": pa.list_(pa.int64()),
    }
)

# (row index of the file in the batch, block index within the file, block contents)
_Block = tuple[int, int, bytes | memoryview]


def count_tokens(
    spark: SparkSession,
    folder: str,
    end_id: int,
    *,
    id_bytes: int = 2,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the ``*.bin`` files found recursively under ``folder``.

    The columns are the file ``path``, the document's 0-based ``ordinal`` in the file, ``start``
    (its token offset), ``n_tokens`` (excluding the EOD id) and ``terminated``. Two consecutive EOD
    ids delimit a document with 0 tokens. Any data after a file's last EOD id, even a partial id, is
    a document with ``terminated`` false. Empty files produce no rows. ``block_tokens`` limits how
    much a task reads and scans at a time, and does not affect the result.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.bin", recursiveFileLookup=True
    )
    last_block = f"(length - 1) DIV {block_tokens * id_bytes}"
    files = files.where("length > 0")
    if _arrow_can_open(SharedPath(spark, folder).qualified):
        blocks = files.selectExpr(
            "path", "length", f"explode(sequence(0, {last_block})) AS block"
        )
        splits = blocks.repartition(int(spark.conf.get(SHUFFLE_PARTITIONS)))
        read = _read_blocks
    else:
        splits = files.select("path", "length", "content")
        read = _split_into_blocks
    scanned = materialize(
        splits.mapInArrow(
            partial(_find_document_ends, read, end_id, id_bytes, block_tokens),
            "path string, length long, block long, ends array<long>",
        )
    )
    summaries = scanned.selectExpr(
        "path", "block", "size(ends) AS docs", "array_max(ends) AS end"
    )
    offsets = with_running_aggregates(
        summaries, ["path"], ["block"], sums=["docs"], maxima=["end"]
    )

    # A trailing document without an EOD id extends to the end of the file.
    file_end = f"length DIV {id_bytes}"
    has_tail = f"block = {last_block} AND length > (greatest(end, end_peak, -1) + 1) * {id_bytes}"
    previous_ends = "slice(array_prepend(ends, nvl(end_peak, -1)), 1, size(ends))"
    return (
        scanned.join(offsets, ["path", "block"])
        .withColumn(
            "ends", F.expr(f"IF({has_tail}, array_append(ends, {file_end}), ends)")
        )
        .withColumn("previous", F.expr(previous_ends))
        .selectExpr(
            "path", "length", "docs_before", "posexplode(arrays_zip(previous, ends))"
        )
        .selectExpr(
            "path",
            "docs_before + pos AS ordinal",
            "col.previous + 1 AS start",
            "col.ends - col.previous - 1 AS n_tokens",
            f"col.ends < {file_end} AS terminated",
        )
    )


def write_token_files(
    docs: DataFrame, encoder: TextEncoder, folder: SharedPath
) -> DataFrame:
    """Write one flat token file per task to an empty directory and return a manifest.

    The manifest has ``doc_id``, ``path`` and ``ordinal`` for each input row. Each task attempt
    writes to its own hidden staging file. Only files from attempts that Spark accepted are
    committed, so failed or speculative attempts neither drop nor duplicate documents.
    """
    if folder.children():
        raise FileExistsError(str(folder))
    write_partition = partial(_write, encoder, folder.make_folder().qualified)
    manifest = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            write_partition, "doc_id long, path string, ordinal long"
        )
    )
    manifest.where("ordinal = 0").select("path").mapInArrow(
        _commit_staged_files, "path string"
    ).count()
    return manifest


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, which unlike a URI is unescaped, to an Arrow file system and path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    authority, _, relative_path = rest.removeprefix("//").partition("/")
    arrow_fs, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return arrow_fs, posixpath.join(root, relative_path)


def _arrow_can_open(path: str) -> bool:
    try:
        arrow_fs, fs_path = _resolve_file_system(path)
        arrow_fs.get_file_info(fs_path)
    except (pa.ArrowException, OSError):
        return False
    return True


def _staging_path(path: str) -> str:
    folder, name = posixpath.split(path)
    return f"{folder}/{_STAGING_PREFIX}{name}"


def _read_blocks(blocks: pa.RecordBatch, block_bytes: int) -> Iterator[_Block]:
    for row_idx, block in enumerate(blocks.to_pylist()):
        arrow_fs, path = _resolve_file_system(block["path"])
        with arrow_fs.open_input_file(path) as file:
            yield row_idx, block["block"], file.read_at(
                block_bytes, block["block"] * block_bytes
            )


def _split_into_blocks(files: pa.RecordBatch, block_bytes: int) -> Iterator[_Block]:
    for row_idx, content in enumerate(files["content"]):
        data = memoryview(content.as_buffer())
        for block_idx, start in enumerate(range(0, len(data), block_bytes)):
            yield row_idx, block_idx, data[start : start + block_bytes]


def _find_document_ends(
    read: Callable[[pa.RecordBatch, int], Iterator[_Block]],
    end_id: int,
    id_bytes: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, block_idx, data in read(batch, block_tokens * id_bytes):
            ids = np.frombuffer(data, f"<u{id_bytes}", len(data) // id_bytes)
            ends = block_idx * block_tokens + np.flatnonzero(ids == end_id)
            file = batch.select(["path", "length"]).slice(row_idx, 1).to_pydict()
            yield pa.record_batch(
                file | {"block": [block_idx], "ends": [ends]}, _BLOCK_SCAN_SCHEMA
            )


def _write(
    encoder: TextEncoder, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    path = f"{folder}/{uuid.uuid4().hex}.bin"
    docs_written = 0
    arrow_fs, staging_path = _resolve_file_system(_staging_path(path))
    with arrow_fs.open_output_stream(staging_path) as file:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                data = b"".join(map(encoder, utf8_texts(texts)))
                ids = np.frombuffer(data, f"<u{encoder.id_bytes}")
                if np.count_nonzero(ids == encoder.end_id) != len(texts):
                    raise ValueError(
                        f"id {encoder.end_id} occurs in a text, so it cannot end one"
                    )
                file.write(data)
            ordinals = np.arange(
                docs_written, docs_written := docs_written + len(batch)
            )
            yield pa.record_batch(
                [batch["doc_id"], [path] * len(batch), ordinals], _MANIFEST_SCHEMA
            )
    if not docs_written:
        arrow_fs.delete_file(staging_path)


def _commit_staged_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for arrow_fs, path in map(_resolve_file_system, batch["path"].to_pylist()):
            if not arrow_fs.get_file_info(path).is_file:
                arrow_fs.move(_staging_path(path), path)
        yield batch
