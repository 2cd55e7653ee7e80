"""End-to-end tests of the five-stage pipeline: each stage feeds the next, and runs are resumable."""

from collections import Counter

import pytest

import corpus_pipeline
from heatfeat.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_colliding_columns


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (n, text, [None, "web", "web", "books"][n % 4]) for n, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, source string"
    docs = with_colliding_columns(create_local_df(spark, rows, schema))
    docs.union(docs.where("doc_id = 3")).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs.columns


def test_applies_each_stage_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    clean = [prose(i, 1500 if i == 1 else 150) for i in range(100)]
    # Synthetic low-quality, repetitive and duplicate documents.
    low_quality = [prose(i, 150).upper().replace(" ", "!! ") for i in range(100, 160)]
    edge_cases = [
        (prose(200, 200) + "\n") * 2,
        clean[0],
        clean[1] + " more",
        *EDGE_CASE_TEXTS,
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(160)]
    columns = write_corpus(spark, tmp_path, clean + low_quality + edge_cases, labels)

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == columns for df in stage_dfs[:-1])
    high_quality, non_repetitive, deduped, mixed = (
        [row.doc_id for row in df.collect()] for df in stage_dfs[:-1]
    )
    assert set(high_quality) & set(range(163)) == {*range(100), 160, 161, 162}
    assert set(non_repetitive) == {*range(100), 161, 162}
    assert sorted(deduped) == list(range(100))
    assert set(mixed) < set(deduped) and len(mixed) > len(set(mixed))
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        mixed
    )

    failing_stages = [
        (name, lambda *_: pytest.fail("redone")) for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect() == pieces
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
