"""Detect logged names that nearly match the names used by features.

Features match operation and material names exactly. Extra whitespace, different casing or a Latin
letter in a Cyrillic word therefore silently excludes the row.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from heatfeat.features.additions import MATERIALS
from heatfeat.features.operations import OPERATION_FEATURES
from heatfeat.functions.literals import sql_text
from heatfeat.operators.frames import union_all
from heatfeat.shop import BLOW, Shop

# Homoglyphs: Latin letters and a digit, and their Cyrillic lookalikes in upper or lower case.
LATIN = "abcehkmoptxy0"
CYRILLIC = "авсенкмортхуо"


def find_near_miss_names(shop: Shop) -> DataFrame:
    """Count rows per table, dataset and name that match an expected name only once normalized."""
    operation_patterns = [
        BLOW,
        *[pattern for _, pattern in OPERATION_FEATURES.values()],
    ]
    return union_all(
        [
            _find_near_misses(shop, "chronom", "nop", operation_patterns),
            _find_near_misses(shop, "sip", "nmsyp", MATERIALS.values()),
        ]
    )


def _find_near_misses(
    shop: Shop, table_name: str, column: str, patterns: Iterable[str]
) -> DataFrame:
    """Find near misses of ``patterns``, which are exact names or prefixes followed by ``%``."""
    patterns_sql = ", ".join(
        f"struct({sql_text(pattern.removesuffix('%'))} AS name, {pattern.endswith('%')} AS is_prefix)"
        for pattern in patterns
    )

    def matches(actual: str, expected: str) -> str:
        return (
            f"IF(it.is_prefix, startswith({actual}, {expected}), {actual} = {expected})"
        )

    normalized_match = matches(_normalize_name(column), _normalize_name("it.name"))
    exact_match = matches(column, "it.name")
    return (
        shop[table_name]
        .groupBy("dataset", column)
        .count()
        .selectExpr(
            f"'{table_name}' AS table_name",
            "dataset",
            f"{column} AS logged_name",
            f"explode(filter(array({patterns_sql}), it -> {normalized_match} AND NOT {exact_match}).name) AS resembles",
            "count AS row_count",
        )
    )


def _normalize_name(name_expr: str) -> str:
    """Build SQL to lowercase a name, strip non-alphanumerics and map homoglyphs to Cyrillic."""
    stripped_expr = rf"regexp_replace(lower({name_expr}), r'[^\p{{L}}\p{{N}}]', '')"
    return f"translate({stripped_expr}, '{LATIN}', '{CYRILLIC}')"
