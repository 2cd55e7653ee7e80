"""Small test corpora built from synthetic text."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatfeat.operators.frames import create_local_df

# Synthetic edge cases: empty text, unusual whitespace, non-Latin scripts, diacritics, special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Two\twords\n",
    "no break and\x1cother\x85spaces are no separators",
    "ÄÖÜ İstanbul ΟΔΟΣ Привет 漢字 😀 é J̌ \x00 end",
    "It's <|endoftext|>, isn't it<|ENDOFTEXT|>? Déjà-vu!! 'tis 3×4÷2 rock'n'roll.'s",
]

# Intermediate and output column names of the operators, which may collide with input columns.
COLLIDING_COLUMNS = "row node key size count rate share pos col shard slot lane place kept score time host"


def prose(seed: int, words: int) -> str:
    """Generate synthetic text with twelve words per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi tor ven sha bel ri nu dax po que wil fen".split()
    word_list = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(word_list[start : start + 12]) for start in range(0, words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    names = [*COLLIDING_COLUMNS.split(), "dotted.name"]
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def sample_folder(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_folder(scale)}/{table}.parquet").to_pylist()


def reference_connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
