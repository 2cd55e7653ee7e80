"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and the other on bad texts. The bytes saved by the good
dictionary relative to the bad one, normalised by text length, are converted to a probability by a
logistic regression fitted on held-out texts. Training uses a bounded sample. Scoring reads each
text once, in full, and requires no shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.llm.batches import utf8_texts
from heatfeat.llm.corpus import uniform
from heatfeat.sources.storage import materialize

# The lowest compression level that searches a large dictionary well, and a hash table that fits it.
_LEVEL, _TABLE_BITS = 5, 20

# Good text is diverse and benefits from a large dictionary; low-quality text has few patterns.
_GOOD_DICTIONARY_BYTES = 1 << 20
_BAD_DICTIONARY_BYTES = 1 << 18

# Segment size for dictionary training, and minimum match length.
_EXCERPT_BYTES, _MATCH_BYTES = 200, 6

# A long text mostly matches its own earlier content, which would mask the difference between the
# dictionaries. Texts are therefore compressed in equal blocks of at most this size.
_BLOCK_BYTES = 2048

# Short texts are noisy, so scores are smoothed with a prior worth this many bytes of typical text.
_PRIOR_BYTES = 64

# Hold out every third sampled text for calibration.
_CALIBRATION_STRIDE = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and calibration parameters; just over 1 MB regardless of corpus size."""

    good_dictionary: bytes
    bad_dictionary: bytes
    typical_saving: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def with_score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is good, and ``predicted`` (1 if >= 0.5).

        Only ``text`` affects the score. Null or empty text scores like a typical labelled text.
        """

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            savings = self.normalised(*self.differences(utf8_texts(texts)))
            return pa.array(_sigmoid(self.slope * savings + self.intercept))

        scored_df = docs.drop("score", "predicted").withColumn(
            "score", score_quality("text")
        )
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def differences(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's compressed size difference (bad minus good) and length, in bytes."""
        compress_good, compress_bad = map(
            _build_compressor, (self.good_dictionary, self.bad_dictionary)
        )
        measurements = [
            (
                sum(
                    len(compress_bad(block)) - len(compress_good(block))
                    for block in _split_blocks(text)
                ),
                len(text),
            )
            for text in texts
        ]
        return tuple(np.array(measurements, float).reshape(-1, 2).T)

    def normalised(self, bytes_saved: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the savings per byte of text, smoothed towards ``typical_saving``."""
        return (bytes_saved + _PRIOR_BYTES * self.typical_saving) / (
            lengths + _PRIOR_BYTES
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 4000,
    sample_text_bytes: int = 12_288,
) -> CompressionClassifier:
    """Train on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Up to ``sample_rows`` documents per class are sampled by ID hash. Texts longer than
    ``sample_text_bytes`` are dropped, not truncated. Calibration restores the true class balance.
    Null, conflicting and orphaned labels are ignored. With only one class, all texts get the same
    score, favouring that class; with no labels, they score 0.5.
    """
    valid_labels_df = materialize(
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .where("quality IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_counts = dict(valid_labels_df.groupBy("quality").count().collect())
    # Pre-sample about twice the target size so that few rows reach the task that ranks them.
    bad_sample_df, good_sample_df = (
        valid_labels_df.where(F.col("quality") == label)
        .where(uniform("doc_id") * class_counts.get(label, 0) < 2 * sample_rows)
        .orderBy(uniform("doc_id"), "doc_id")
        .limit(sample_rows)
        for label in (0, 1)
    )
    sample = sorted(
        docs.select(
            "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
        )
        .where(F.length("text") <= sample_text_bytes)
        .join(F.broadcast(bad_sample_df.union(good_sample_df)), "doc_id")
        .groupBy(uniform("doc_id"), "doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .collect()
    )
    # Deduplicate texts to prevent leakage between the dictionary training and calibration sets.
    label_by_text = {bytes(row.text): row.quality for row in sample}
    bad_texts, good_texts = (
        [text for text in label_by_text if label_by_text[text] == label]
        for label in (0, 1)
    )
    return _fit_from_texts(
        good_texts,
        bad_texts,
        class_counts.get(1, 0) / max(sum(class_counts.values()), 1),
    )


def _fit_from_texts(
    good_texts: list[bytes], bad_texts: list[bytes], good_prior: float
) -> CompressionClassifier:
    def get_training_split(texts: list[bytes]) -> list[bytes]:
        return [text for index, text in enumerate(texts) if index % _CALIBRATION_STRIDE]

    model = CompressionClassifier(
        _build_dictionary(get_training_split(good_texts), _GOOD_DICTIONARY_BYTES),
        _build_dictionary(get_training_split(bad_texts), _BAD_DICTIONARY_BYTES),
    )
    good_texts = good_texts[::_CALIBRATION_STRIDE]
    bad_texts = bad_texts[::_CALIBRATION_STRIDE]
    if not (good_texts and bad_texts):
        return replace(
            model, intercept=float(np.log((len(good_texts) + 1) / (len(bad_texts) + 1)))
        )
    bytes_saved, lengths = model.differences(good_texts + bad_texts)
    class_counts = np.array([len(good_texts), len(bad_texts)])
    weights = np.repeat(
        np.array([good_prior, 1 - good_prior]) / class_counts, class_counts
    )
    savings_per_byte = bytes_saved / np.maximum(lengths, 1)
    median_saving = np.quantile(
        savings_per_byte, 0.5, weights=weights, method="inverted_cdf"
    )
    model = replace(model, typical_saving=float(median_saving))
    # Platt's smoothed targets avoid 0 and 1, keeping the slope finite under perfect separation.
    targets = np.repeat(
        [(len(good_texts) + 1) / (len(good_texts) + 2), 1 / (len(bad_texts) + 2)],
        class_counts,
    )
    slope, intercept = _fit_logistic(
        model.normalised(bytes_saved, lengths), targets, weights
    )
    return replace(model, slope=slope, intercept=intercept)


def _build_dictionary(texts: Sequence[bytes], max_bytes: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            max_bytes, texts, k=_EXCERPT_BYTES, d=_MATCH_BYTES, level=_LEVEL
        )
    except zstandard.ZstdError:
        # With too few samples to train on, fall back to the raw texts as the dictionary.
        return b"\n".join(texts)[-max_bytes:]
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, min_match=_MATCH_BYTES, hash_log=_TABLE_BITS, write_dict_id=False
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress


def _split_blocks(text: bytes) -> Iterator[bytes]:
    num_blocks = math.ceil(len(text) / _BLOCK_BYTES)
    return (
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that minimise log loss, by Newton's method with step halving."""
    design = np.stack([values, np.ones(len(values))], axis=1)

    def log_loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(design @ coefs)
        hessian = design.T * (weights * probs * (1 - probs)) @ design
        step = np.linalg.pinv(hessian) @ design.T @ (weights * (targets - probs))
        while log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        coefs += step
    return float(coefs[0]), float(coefs[1])
