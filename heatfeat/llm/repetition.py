"""Quality filters that reject highly repetitive documents.

Metrics are computed per document, so no shuffle is needed. Each batch is vectorized with NumPy:
words are dictionary-encoded, a single prefix sum gives the rolling hash of any n-gram, and sorting
the hashes finds the duplicate n-grams.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.llm.batches import text_slices
from heatfeat.llm.corpus import pack_row_struct

_WHITESPACE = " \t\n\v\f\r"
_SYMBOL = "[#*$%&|<>]"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maximum fraction of characters in duplicate n-grams, by n. These are 0.1 above the thresholds of
# Rae et al. (2021), which reject a short page just because its footer repeats its header.
_NGRAM_LIMITS = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}

# The three SplitMix64 constants. The first is odd, so it has an inverse modulo 2^64.
_BASE, *_MIXERS = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filters. The first three fields define the base rules."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_line_share: float = 0.2
    max_ngram_shares: Mapping[int, float] = field(default_factory=_NGRAM_LIMITS.copy)


def with_repetition_verdict(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics over each full text and apply the rules. Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated window, including its first occurrence;
    - ``dup_line_share``: fraction of characters in non-blank lines that are in duplicate lines;
    - ``dup_5gram_share`` etc.: fraction of word characters in a previously seen n-gram;
    - ``base_failed``: the text has too few words, or too many words in repeated windows;
    - ``kept``: the text passes every rule. A value exactly at its threshold passes.

    A null or empty text scores 0 on every metric and fails the minimum word count. Rows are
    evaluated independently, so duplicate rows are preserved.
    """
    limits = {"dup_line_share": rules.max_line_share}
    limits |= {
        f"dup_{n}gram_share": limit for n, limit in rules.max_ngram_shares.items()
    }
    names = [*_COUNTS, *limits]

    @F.arrow_udf(
        ", ".join(f"{name} {'double' if name in limits else 'long'}" for name in names)
    )
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunk_metrics = [
            _compute_repetition_metrics(chunk, rules) for chunk in text_slices(texts)
        ]
        columns = [
            np.concatenate([metrics[name] for metrics in chunk_metrics])
            for name in names
        ]
        return pa.StructArray.from_arrays(columns, names)

    too_short = f"n_words < {rules.min_words}"
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    within_limits = " AND ".join(
        f"{name} <= {limit}D" for name, limit in limits.items()
    )
    added_columns = [*names, "base_failed", "kept"]
    return (
        docs.select(
            pack_row_struct(docs, *added_columns),
            compute_metrics("text").alias("measures"),
        )
        .select("row", "measures.*")
        .withColumn("base_failed", F.expr(f"{too_short} OR {too_repetitive}"))
        .withColumn("kept", F.expr(f"NOT base_failed AND {within_limits}"))
        .select("row.*", *added_columns)
    )


def _compute_repetition_metrics(
    texts: pa.Array, rules: RepetitionRules
) -> dict[str, np.ndarray]:
    def sum_by_doc(
        doc_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_idx, weights, minlength=len(texts)).astype(np.int64)

    def share_by_doc(
        doc_idx: np.ndarray, weights: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        return sum_by_doc(doc_idx, weights) / np.maximum(totals, 1)

    doc_idx, line_ids, chars = _dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    dups = _duplicate_indices(line_ids)[1]
    metrics = {
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL)
        .to_numpy()
        .astype(np.int64),
        "n_dup_lines": sum_by_doc(doc_idx[dups]),
        "dup_line_share": share_by_doc(
            doc_idx[dups], chars[dups], sum_by_doc(doc_idx, chars)
        ),
    }
    doc_idx, word_ids, chars = _dictionary_encode_parts(
        pc.ascii_split_whitespace(texts)
    )
    metrics |= {
        "n_words": sum_by_doc(doc_idx),
        "word_chars": sum_by_doc(doc_idx, chars),
    }
    char_offsets = np.cumulative_sum(chars, include_initial=True)
    ngram_sizes = sorted({rules.window_words, *rules.max_ngram_shares})
    for n, repeated, dups in _find_repeated_ngrams(doc_idx, word_ids, ngram_sizes):
        covered = char_offsets[_clipped_window_ends(dups, n)] - char_offsets[dups]
        metrics[f"dup_{n}gram_share"] = share_by_doc(
            doc_idx[dups], covered, metrics["word_chars"]
        )
        if n == rules.window_words:
            metrics["n_repeat_words"] = sum_by_doc(
                doc_idx[repeated], _clipped_window_ends(repeated, n) - repeated
            )
    return metrics


def _dictionary_encode_parts(
    split: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, per-document dictionary id and length of each non-blank part."""
    parts = split.flatten().dictionary_encode()
    ids = parts.indices.to_numpy()
    non_blank = (
        pc.binary_length(pc.ascii_ltrim(parts.dictionary, _WHITESPACE)).to_numpy()[ids]
        > 0
    )
    doc_idx = pc.list_parent_indices(split).to_numpy()[non_blank]
    ids = ids[non_blank]
    return (
        doc_idx,
        doc_idx << 32 | ids,
        pc.utf8_length(parts.dictionary).to_numpy()[ids],
    )


def _find_repeated_ngrams(
    doc_idx: np.ndarray, word_ids: np.ndarray, ngram_sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n and the starts of repeated n-grams, with and without first occurrences.

    ``ngram_sizes`` must be in ascending order.
    """
    hashes = word_ids.astype(np.uint64) + np.uint64(_BASE)
    for mixer in _MIXERS:
        hashes = (hashes ^ hashes >> 30) * np.uint64(mixer)
    powers, inverses = (
        np.full(len(word_ids), pow(_BASE, sign, 1 << 64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    sums = np.cumulative_sum((hashes ^ hashes >> 31) * powers, include_initial=True)
    starts = np.arange(len(word_ids))
    for n in ngram_sizes:
        # An n-gram can only repeat if its prefix does, so non-repetitive text is pruned early.
        starts = starts[starts + n <= len(word_ids)]
        starts = starts[doc_idx[starts] == doc_idx[starts + n - 1]]
        repeated, dups = _duplicate_indices(
            (sums[starts + n] - sums[starts]) * inverses[starts]
        )
        yield n, starts[repeated], starts[dups]
        starts = starts[repeated]


def _duplicate_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of duplicated values, with and without first occurrences."""
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    is_repeated = np.zeros(len(values), bool)
    is_repeated[order[ties]] = is_repeated[order[ties + 1]] = True
    indices = np.flatnonzero(is_repeated)
    return indices, np.delete(indices, np.unique(values[indices], return_index=True)[1])


def _clipped_window_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return each window's end, clipped to the next start to avoid double-counting overlaps."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends
