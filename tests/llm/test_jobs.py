"""Tests for the corpus CLI jobs and for manually chained operators."""

from heatfeat.cli import discover_jobs, main
from heatfeat.llm import queries, recipe
from heatfeat.llm.licenses import with_licenses
from heatfeat.llm.mixing import mix_sources
from heatfeat.llm.packing import assemble_sequences, pack_documents
from heatfeat.llm.simhash import drop_near_duplicates
from heatfeat.sources.storage import materialize
from tests.llm.corpus import make_documents, prose


def test_token_count_job_reads_exported_files(spark, tmp_path):
    make_documents(spark, ["a a a", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokens_dir = f"{tmp_path}/tokens"
    counts_dir = f"{tmp_path}/counts"
    main(["export_token_files", str(tmp_path), tokens_dir], discover_jobs(queries))
    main(
        ["file_token_counts", tokens_dir, "--save", counts_dir], discover_jobs(queries)
    )
    assert sorted(row.n_tokens for row in spark.read.parquet(counts_dir).collect()) == [
        0,
        3,
    ]


def test_sequences_exclude_proprietary_and_duplicate_documents(spark):
    texts = [
        prose(1, 50),
        prose(1, 50),
        prose(2, 50) + "\nAll rights reserved.",
        prose(3, 50),
    ]
    docs = make_documents(spark, texts).selectExpr("*", "'web' AS source")
    usable_df = with_licenses(docs).where("license_family != 'proprietary'")
    mixed_df = mix_sources(
        materialize(drop_near_duplicates(usable_df)), {"web": 1}, epochs=9
    )
    (sequence,) = assemble_sequences(
        pack_documents(mixed_df, recipe.sequence_encoder(spark))
    ).collect()
    assert set(sequence.doc_ids) == {0, 3} and len(sequence.ids) == 4 * sequence.length
