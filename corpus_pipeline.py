"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Each stage reads the full output of the previous stage and writes its own output as Parquet.
Rerunning with the same output directory resumes after the last completed stage.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatfeat.llm import recipe
from heatfeat.llm.corpus import pack_row_struct, read_table
from heatfeat.llm.mixing import mix_sources
from heatfeat.llm.packing import pack_documents
from heatfeat.llm.repetition import with_repetition_verdict
from heatfeat.llm.simhash import drop_near_duplicates
from heatfeat.sources.storage import read_or_build_table, resolve_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the compression classifier scores below 0.5. Keep all rows if no labels exist."""
    scored = recipe.quality_classifier(docs, sf_dir).with_score(
        docs.select("text", pack_row_struct(docs))
    )
    return scored.where("predicted = 1").select("row.*")


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is repetitive, null or shorter than 20 words."""
    return (
        with_repetition_verdict(docs.select("text", pack_row_struct(docs)))
        .where("kept")
        .select("row.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(
        docs, shingle_words=recipe.SHINGLE_WORDS, max_distance=recipe.MAX_BIT_DISTANCE
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch using the target source weights.

    Null is treated as its own source, and upsampled rows keep their original id.
    """
    rows = docs.select(
        "doc_id", "source", "text", F.struct(pack_row_struct(docs)).alias("original")
    )
    return mix_sources(rows, exponent=recipe.WEIGHT_EXPONENT).select("original.row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including upsampled ones, and return the chunks with ids and positions."""
    chunks = pack_documents(
        docs, recipe.sequence_encoder(spark), capacity=recipe.SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_unrepetitive),
    ("simhash_near_dedup", keep_one_of_each),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed chunks."""
    work_dir = resolve_work_dir(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = read_or_build_table(work_dir / name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("heatfeat corpus").getOrCreate(), *sys.argv[1:])
