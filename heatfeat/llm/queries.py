"""Jobs that apply the corpus operators to full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatfeat.llm import recipe
from heatfeat.llm.corpus import read_table
from heatfeat.llm.embeddings import embedding_groups
from heatfeat.llm.licenses import with_licenses
from heatfeat.llm.mixing import mix_sources
from heatfeat.llm.packing import pack_documents
from heatfeat.llm.repetition import with_repetition_verdict
from heatfeat.llm.sharding import shard_documents
from heatfeat.llm.simhash import simhash_groups
from heatfeat.llm.token_files import count_tokens, write_token_files
from heatfeat.llm.url_lists import with_list_verdict
from heatfeat.sources.storage import SharedPath


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    docs_df = read_table(spark, data_dir, "documents")
    return simhash_groups(
        docs_df,
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_BIT_DISTANCE,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size in bytes."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), exponent=recipe.WEIGHT_EXPONENT
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the repetition filter."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_repetition_verdict(docs_df).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the pieces with their checksums."""
    docs_df = read_table(spark, data_dir, "documents")
    encoder = recipe.sequence_encoder(spark, tokenizer_dir)
    pieces_df = pack_documents(docs_df, encoder, capacity=recipe.SEQUENCE_TOKENS)
    return pieces_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return embedding_groups(
        read_table(spark, data_dir, "embeddings"), threshold=recipe.MIN_COSINE
    )


def export_token_files(
    spark: SparkSession, data_dir: str, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to flat token files in a new folder and return their locations."""
    docs_df = read_table(spark, data_dir, "documents")
    encoder = recipe.flat_file_encoder(spark, tokenizer_dir)
    return write_token_files(docs_df, encoder, SharedPath(spark, folder))


def file_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document in a folder of flat token files."""
    return count_tokens(spark, folder, recipe.END_OF_TEXT)


def capture_verdicts(spark: SparkSession, captures: str, entries: str) -> DataFrame:
    """Check a Parquet table of web captures against a Parquet table of dated URL list entries."""
    return with_list_verdict(spark.read.parquet(captures), spark.read.parquet(entries))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and checksum, using 16 shards balanced by byte size.

    Identical texts share a shard. ``grown_shard``, the document's assignment after adding a shard,
    is null because size-based balancing does not guarantee stable assignments when resharding.
    """
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(docs_df, recipe.SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with the compression classifier and flag the holdout set."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = recipe.quality_classifier(docs_df, data_dir).with_score(docs_df)
    return scored_df.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences and matched sentence identifiers."""
    return with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "license_family",
        F.array_join("license_sentences", ",").alias("license_sentences"),
    )
