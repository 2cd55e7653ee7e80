"""Tests for the repetition rules against a reference implementation that compares words directly."""

import random
from collections import defaultdict

import pytest

from heatfeat.llm import queries
from heatfeat.llm.repetition import RepetitionRules, with_repetition_verdict
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    prose,
    sample_folder,
    read_sample_rows,
    with_colliding_columns,
    split_words,
)


def find_repeated_ngram_positions(words, n, skip_count):
    ngram_starts = defaultdict(list)
    for start in range(len(words) - n + 1):
        ngram_starts[tuple(words[start : start + n])].append(start)
    repeated = (
        start
        for starts in ngram_starts.values()
        if starts[1:]
        for start in starts[skip_count:]
    )
    return {pos for start in repeated for pos in range(start, start + n)}


def reference_verdict(text, rules=RepetitionRules()):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_chars = sum(map(len, words))
    line_chars = sum(map(len, lines))
    repeated_ngram_words = len(find_repeated_ngram_positions(words, 8, 0))
    fractions = [(line_chars - sum(map(len, set(lines)))) / max(line_chars, 1)] + [
        sum(len(words[pos]) for pos in find_repeated_ngram_positions(words, n, 1))
        / max(word_chars, 1)
        for n in rules.max_ngram_shares
    ]
    limits = [rules.max_line_share, *rules.max_ngram_shares.values()]
    base_failed = len(words) < 20 or 100 * repeated_ngram_words > 30 * len(words)
    passed = not base_failed and all(
        fraction <= limit for fraction, limit in zip(fractions, limits)
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        word_chars,
        symbol_count,
        repeated_lines,
        repeated_ngram_words,
        *fractions,
        base_failed,
        passed,
    )


def test_sample_corpus_matches_brute_force(spark):
    expected = [
        (row["doc_id"], *reference_verdict(row["text"]))
        for row in read_sample_rows("documents")
    ]
    assert sorted(
        queries.repetition_verdicts(spark, sample_folder()).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    "rules", [RepetitionRules(), RepetitionRules(max_ngram_shares={2: 0.5})]
)
def test_edge_case_and_repetitive_texts_match_brute_force(spark, rules):
    rng = random.Random(3)
    parts = ["a ", "é ", "a\n", "\r\n", " \n", "<|> "]
    texts = ["".join(rng.choices(parts, [9, 9, 2, 1, 1, 1], k=n)) for n in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(1, 90_000) + prose(1, 500),
        "x " * 9,
        prose(2, 30),
        prose(2, 30),
    ]
    actual = with_repetition_verdict(
        make_documents(spark, texts).coalesce(2), rules
    ).collect()
    assert [row[2:] for row in actual] == [
        reference_verdict(row.text, rules) for row in actual
    ]
    assert len(actual) == len(texts)


def test_rejects_short_repeated_ngrams_that_pass_base_rules(spark):
    repeated_phrase = " ".join(f"buy the very best cheap pills {i}" for i in range(20))
    repeated_header = "\n".join([prose(1, 12), prose(2, 80), prose(1, 12)])
    actual = (
        with_repetition_verdict(
            make_documents(spark, [repeated_phrase, repeated_header])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept) for row in actual] == [
        (False, False),
        (False, True),
    ]


@pytest.mark.parametrize("texts", [[], [None], [prose(1, 30)]])
def test_preserves_extra_columns_and_duplicate_rows(spark, texts):
    docs = with_colliding_columns(make_documents(spark, texts))
    actual = with_repetition_verdict(docs.union(docs)).select("row", "kept").collect()
    assert actual == [("extra", text is not None) for text in texts] * 2


def test_filter_evaluates_udf_once_without_shuffle(spark):
    filtered_df = with_repetition_verdict(make_documents(spark, ["a"])).where("kept")
    plan = get_physical_plan(filtered_df.select("text"))
    assert plan.count("repetition(") == 1 and "Exchange" not in plan
