"""Licence detection based on the sequence of known sentences in a text.

Follows the sentence-matching method of German, Manabe and Inoue (2010). Runs as a single projection
of built-in functions over whole texts, with no shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatfeat.llm.corpus import pack_row_struct
from heatfeat.llm.license_rules import (
    FAMILIES,
    KEYWORDS,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

# Licence texts are hard-wrapped, so a line break ends a sentence only at a blank line, after a tag,
# or before a word that starts a notice. Leading comment markers are ignored.
_COMMENT_PREFIX = r"[ \t\r#*/;%>|!-]*+"
_SENTENCE_STARTS = "Copyright|Licen[sc]ed |Licen[sc]e:|Released|Distributed|This |All |Permission|SPDX-"
_SENTENCE_END = rf"[.!?](?<!\b[vV]\.)\s|\n{_COMMENT_PREFIX}(?=\n|{_SENTENCE_STARTS})"
_TAG_LINE = r"(?m)^(.{0,8}(?:SPDX-License-Identifier|Licen[sc]e):.*)"

_OUTPUT_COLUMNS = ("license_sentences", "licenses", "license_family")


def with_licenses(docs_df: DataFrame) -> DataFrame:
    """Add columns describing the licences detected in each text.

    ``license_sentences`` lists the identifiers of matched sentences in text order. ``licenses``
    lists the distinct licences detected, in rule order. ``license_family`` is the most restrictive
    of their families, or ``none`` if nothing matches, as for null or empty text. An unrecognised
    grant is reported as ``Unknown``. Rows are processed independently, so duplicates are preserved.
    """
    # Transforming a one-element array makes Spark evaluate the sentences once for all rules.
    matches = F.transform(
        F.array(sentence_identifiers(F.col("text"))),
        lambda ids: F.struct(ids.alias("known"), _matching_rules(ids).alias("rules")),
    )
    strictest_family = F.get(F.lit(list(FAMILIES)), F.array_max("rules.family"))
    return docs_df.select(
        pack_row_struct(docs_df, *_OUTPUT_COLUMNS), F.inline_outer(matches)
    ).select(
        "row.*",
        F.col("known").alias("license_sentences"),
        F.array_distinct("rules.license").alias("licenses"),
        F.coalesce(strictest_family, F.lit("none")).alias("license_family"),
    )


def sentence_identifiers(text: Column) -> Column:
    """Return the identifiers of the known licence sentences in ``text``, in order."""
    sentences = F.split(F.regexp_replace(text, _TAG_LINE, "$1\n"), _SENTENCE_END)
    normalised = F.transform(F.filter(sentences, _has_keyword), _normalise_sentence)
    identifiers = F.array_compact(F.transform(normalised, _identify_sentence))
    return F.when(_has_keyword(text), identifiers).otherwise(F.array())


def _has_keyword(text: Column) -> Column:
    return F.exists(
        F.array(F.lower(text)),
        lambda lowered: reduce(or_, map(lowered.contains, KEYWORDS)),
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise to lower-case alphanumeric tokens, with one space between them and at each end."""
    padded = F.concat(F.lit(" "), F.lower(sentence), F.lit(" "))
    words = F.regexp_replace(padded, r"[^\p{L}\p{N}]+", " ")
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _identify_sentence(sentence: Column) -> Column:
    patterns = {
        name: f"(?:^| )(?:{phrase}) " for name, phrase in SENTENCE_PATTERNS.items()
    }
    return F.coalesce(
        *(F.when(sentence.rlike(patterns[name]), name) for name in patterns)
    )


def _matching_rules(identifiers: Column) -> Column:
    """Return the matching rules, applying each in order to the identifiers not yet consumed."""
    rules = F.expr(f"array({', '.join(map(_rule_struct, RULES))})")
    empty_rules = F.slice(rules, 1, 0)

    def make_state(remaining: Column, matched: Column) -> Column:
        return F.struct(remaining.alias("left"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(acc["left"], rule["pattern"], F.lit("<>"))
        is_match = F.regexp_like(acc["left"], rule["pattern"])
        return F.when(
            is_match, make_state(remaining, F.array_append(acc["matched"], rule))
        ).otherwise(acc)

    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    matched = F.aggregate(rules, make_state(sequence, empty_rules), apply_rule)[
        "matched"
    ]
    return F.when(F.size(identifiers) > 0, matched).otherwise(empty_rules)


def _rule_struct(rule: Rule) -> str:
    preamble = f"(?:<(?:{'|'.join(PREAMBLE)})>){{0,32}}"
    steps = (
        f"(?:<{step.rstrip('?')}>){'?' * step.count('?')}"
        for step in rule.sequence.split()
    )
    return (
        f"named_struct('license', '{rule.license}', 'family', {FAMILIES.index(rule.family)}, "
        f"'pattern', '{preamble}{''.join(steps)}')"
    )
