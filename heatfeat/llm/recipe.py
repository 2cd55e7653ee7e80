"""Production settings shared by the corpus jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatfeat.llm.compression import CompressionClassifier, fit_classifier
from heatfeat.llm.corpus import read_table
from heatfeat.llm.tokenizing import TextEncoder, tokenizer_file

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_COSINE = 0.93
SHARDS = 16

# A source's target weight is its size raised to this power.
WEIGHT_EXPONENT = 0.5

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096

# Token id appended to each document in a training sequence.
END_OF_DOCUMENT = 1

# Flat files have no index, so documents are delimited by an id no text encodes to: <|endoftext|>.
END_OF_TEXT = 49407


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout set used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_classifier(docs_df: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit a classifier on ``docs_df`` with labels from ``data_dir``, excluding the holdout set."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    return fit_classifier(docs_df, labels_df.where(~is_held_out()))


def sequence_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Create the encoder for training sequences, which emits 32-bit token ids."""
    return TextEncoder(spark, tokenizer_file(TOKENIZER, tokenizer_dir), END_OF_DOCUMENT)


def flat_file_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Create the encoder for flat token files, which emits 16-bit token ids."""
    path = tokenizer_file(TOKENIZER, tokenizer_dir)
    return TextEncoder(spark, path, END_OF_TEXT, id_bytes=2, specials_as_text=True)
