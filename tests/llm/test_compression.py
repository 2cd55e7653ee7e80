"""Tests for the compression classifier, evaluated on held-out labels."""

import zlib

import numpy as np
import pytest

from heatfeat.llm import queries, recipe
from heatfeat.llm.compression import fit_classifier
from heatfeat.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    sample_folder,
    read_sample_rows,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    """Generate low-quality synthetic text in uppercase with exclamation marks."""
    return prose(seed, words).upper().replace(" ", "!! ")


def make_mixed_texts(count):
    return [(prose if i % 2 else junk)(i, 150) for i in range(count)]


def test_held_out_scores_are_accurate_and_calibrated(spark):
    rows = queries.quality_scores(spark, sample_folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.1")
    }
    labeled_scores = [
        (labels[row.doc_id], row.score)
        for row in rows
        if row.held_out and row[0] in labels
    ]
    y_true, scores = np.array(labeled_scores).T
    assert (scores[y_true == 1] >= 0.5).mean() > 0.995
    assert (scores[y_true == 0] < 0.5).mean() > 0.97
    assert (
        abs(scores.mean() - y_true.mean()) < 0.02
        and ((scores - y_true) ** 2).mean() < 0.03
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = make_documents(spark, make_mixed_texts(90))
    models = []
    for flip in (0, 1):
        held_out = [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in range(90)]
        labels = [
            (doc_id, (doc_id + flip * is_held_out) % 2)
            for doc_id, is_held_out in enumerate(held_out)
        ]
        create_local_df(spark, labels, LABEL_SCHEMA).write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        models.append(
            recipe.quality_classifier(docs.repartition(2 + flip), f"{tmp_path}/{flip}")
        )
    assert models[0] == models[1] and models[0].slope > 0


def test_small_sample_with_edge_cases_separates_classes(spark):
    texts = [
        *make_mixed_texts(200),
        prose(1, 40) + junk(2, 60_000),
        *EDGE_CASE_TEXTS,
        prose(3, 200_000),
    ]
    labels = [(n, n % 2) for n in range(100)] + [
        (0, 1),
        (None, 1),
        (5, None),
        (999, 0),
        (201, 1),
    ]
    docs = with_colliding_columns(make_documents(spark, texts))
    model = fit_classifier(
        docs.union(docs), create_local_df(spark, labels, LABEL_SCHEMA), sample_rows=30
    )
    rows = model.with_score(docs).orderBy("doc_id").collect()
    assert [row.predicted for row in rows[100:201]] == [
        doc_id % 2 for doc_id in range(100, 201)
    ]
    assert (
        all(0 <= row.score <= 1 for row in rows) and rows[201].score == rows[202].score
    )
    assert rows[-1].predicted == 1


@pytest.mark.parametrize(
    "labels, predicted",
    [([], {1}), ([(0, 0), (2, 0)], {0}), ([(1, 1)], {1}), ([(0, 0), (1, 1)], {1})],
)
def test_too_few_labels_produce_constant_score(spark, labels, predicted):
    docs = make_documents(spark, make_mixed_texts(4))
    rows = (
        fit_classifier(docs, create_local_df(spark, labels, LABEL_SCHEMA))
        .with_score(docs)
        .collect()
    )
    assert (
        len({row.score for row in rows}) == 1
        and {row.predicted for row in rows} == predicted
    )
