"""Plain DuckDB SQL equivalents of the CSV-to-features jobs.

Common table expressions shadow the stored tables, so the feature SQL runs on them unchanged.
"""

from heatfeat.features.plain_sql import TRAIN_FEATURE_TABLE
from heatfeat.ingest.plain_sql import PARSED_LINES, accepted_rows

_TRAINING_SOURCES = ("target_train", "plavki", "chugun", "chronom", "sip", "gas")
_SOURCES = (*_TRAINING_SOURCES, "sample_submission")

_DELIVERED_CTES = ", ".join(
    f"new_{name} AS MATERIALIZED (SELECT * EXCLUDE (file_path, line_no) FROM ({accepted_rows(name)}))"
    for name in _SOURCES
)
_AFFECTED_HEATS = " UNION ".join(
    f"SELECT nplv FROM new_{name} WHERE dataset = 'train'" for name in _TRAINING_SOURCES
)


def with_delivered_rows(query: str, with_stored_rows: bool = True) -> str:
    """Wrap a query so that it runs as if the accepted lines had been appended to the tables."""
    combined_ctes = ", ".join(
        f"{name} AS (FROM {name} WHERE {with_stored_rows} UNION ALL BY NAME FROM new_{name})"
        for name in _SOURCES
    )
    return f"WITH {PARSED_LINES}, {_DELIVERED_CTES}, {combined_ctes}\n{query}"


DELIVERED_TRAIN_FEATURES = with_delivered_rows(
    TRAIN_FEATURE_TABLE, with_stored_rows=False
)

REFRESHED_TRAIN_FEATURES = with_delivered_rows(
    f"SELECT *, nplv IN ({_AFFECTED_HEATS}) AS refreshed FROM ({TRAIN_FEATURE_TABLE})"
)
