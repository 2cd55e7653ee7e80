"""Helpers for building small test data directories from Python rows."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from heatfeat.schemas import (
    ENTITY_SCHEMAS,
    LINES_SCHEMA,
    NUMBER,
    TEXT,
    WHOLE,
    get_stored_schema,
)

SCHEMAS = {entity: get_stored_schema(entity) for entity in ENTITY_SCHEMAS}
SCHEMAS |= {"csv_lines": LINES_SCHEMA, "submission_lines": LINES_SCHEMA}

# Ten minutes before daylight saving time starts in the test session's time zone.
START_TIME = datetime(2023, 3, 26, 1, 50)


def at(seconds: float) -> datetime:
    """Return the wall-clock time ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def make_row(table: str, **values: object) -> dict:
    """Build a row from ``values``, defaulting to train heat 1 with nulls or placeholders."""
    placeholders = {WHOLE: 1, NUMBER: 0.0, TEXT: "x"}
    defaults = {
        field.name: None if field.nullable else placeholders[field.dataType]
        for field in SCHEMAS[table]
    }
    return defaults | ({"dataset": "train"} if "dataset" in defaults else {}) | values


def append_rows(data_dir: Path | str, table: str, rows: Sequence[Mapping]) -> None:
    """Append one Parquet file to a table atomically, so streams never read a partial file."""
    schema = pa.schema(
        [(field.name, to_arrow_type(field.dataType)) for field in SCHEMAS[table]]
    )
    path = Path(data_dir, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist([make_row(table, **row) for row in rows], schema),
        staging_path,
    )
    staging_path.rename(path)


def write_tables(data_dir: Path, files: int = 1, **tables: Sequence[Mapping]) -> str:
    """Write all tables to ``data_dir``; omitted tables are written empty."""
    for table in SCHEMAS:
        for file_index in range(files):
            append_rows(data_dir, table, tables.get(table, [])[file_index::files])
    return str(data_dir)


def to_line_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Convert text file contents to ``csv_lines`` rows."""
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_files(data_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files under ``data_dir``."""
    for path, lines in files.items():
        (data_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / path).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(data_dir)
