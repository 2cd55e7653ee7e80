"""Schema validation and type conversion for CSV lines.

A file's stem identifies its table, and its header maps fields to columns. There is no schema
inference. A line is rejected with the first reason that applies:

``unknown_table``
    The stem does not match a declared table.
``bad_layout``
    The header is missing or invalid, the quoting is malformed, or the field count is wrong.
``bad_value``
    A field is neither a null token nor valid for its column's type.
``missing_value``
    A required column contains a null token.
"""

import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from heatfeat.functions.csv_fields import FIELD_PARSERS, is_null_token, split_fields
from heatfeat.operators.frames import get_input_bytes, create_local_df
from heatfeat.operators.skew import summary_join
from heatfeat.schemas import (
    CSV_COLUMN_NAMES,
    DECLARED_TABLES,
    ENTITY_SCHEMAS,
    LINES_SCHEMA,
    REJECTED_LINES_SCHEMA,
    DeclaredTable,
    get_entity_tables,
)
from heatfeat.settings import SMALL_INPUT_BYTES

# Destinations for lines that are not loaded into a declared table.
REJECTED, SKIPPED = "rejected", "skipped"

# A data type and an ordinal within that type, e.g. "the third double column". Tables share slots,
# so one compact plan parses the lines of all tables in a single pass.
Slot = tuple[DataType, int]

# Characters used in CSV column names, for case-insensitive header matching.
_HEADER_LETTERS = string.ascii_lowercase + "".join(CSV_COLUMN_NAMES.values()).lower()

# Minimum input size for which parsing justifies the overhead of a separate task.
_MIN_TASK_BYTES = 256 << 10


def parse_lines(
    lines: DataFrame, entity: str | None = None, table_name: str | None = None
) -> DataFrame:
    """Parse the lines of all ``.csv`` files, or only the files for ``entity``.

    Each line gets its file's ``table_name`` and a ``destination``: the table name if accepted,
    ``rejected`` if invalid, or ``skipped`` for headers and empty lines. Accepted lines populate
    their table's columns and leave the others null. Rejected lines retain ``line_text`` and get a
    ``reason`` and, for value errors, the first ``bad_column``.

    If ``table_name`` is given, every file is parsed as that table, regardless of its stem.
    """
    tables = DECLARED_TABLES if entity is None else get_entity_tables(entity)
    slots = list(
        dict.fromkeys(slot for table in tables for slot in _entity_slots(table.entity))
    )
    metadata_df = F.broadcast(_table_metadata(lines.sparkSession, tables, slots))
    csv_df = lines.where("endswith(file_path, '.csv')")
    if table_name is None:
        tagged_df = _with_table_name(csv_df, entity)
    else:
        tagged_df = csv_df.withColumn("table_name", F.lit(table_name))
    positions_df = _field_positions(tagged_df.join(metadata_df, "table_name"))
    joined_df = summary_join(
        _repartition_for_parsing(tagged_df), positions_df, ["file_path"], "left"
    )
    validated_df = _with_parsed_values(
        joined_df.join(metadata_df, "table_name", "left"), slots
    ).selectExpr(
        *LINES_SCHEMA.names,
        "table_name",
        f"{_first_error_sql(slots)} AS fault",
        *_value_columns(tables, slots),
    )
    return validated_df.selectExpr(
        "* EXCEPT (line_text, fault)",
        "fault.reason",
        "fault.bad_column",
        "IF(fault IS NULL, NULL, line_text) AS line_text",
        f"""CASE WHEN line_no = 1 OR line_text = '' THEN '{SKIPPED}'
                 WHEN fault IS NULL THEN table_name ELSE '{REJECTED}' END AS destination""",
    )


def accepted_rows(parsed_df: DataFrame, entity: str) -> DataFrame:
    """Return an entity's accepted rows in its schema, plus their file, line and dataset."""
    tables = get_entity_tables(entity)
    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN '{table.dataset}'" for table in tables
    )
    dataset_sql = f"CASE table_name {when_clauses} END AS dataset"
    columns = ["file_path", "line_no", dataset_sql, *ENTITY_SCHEMAS[entity].names]
    return _filter_by_destination([table.name for table in tables], parsed_df, columns)


def parse_entity_rows(lines: DataFrame, entity: str) -> DataFrame:
    """Parse only one entity's files, and return their :func:`accepted_rows`."""
    return accepted_rows(parse_lines(lines, entity), entity)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and rejection reason."""
    return _filter_by_destination([REJECTED], parsed_df, REJECTED_LINES_SCHEMA.names)


def file_report(parsed_df: DataFrame) -> DataFrame:
    """Count loaded and rejected lines per CSV file, including files with no data rows."""
    destination = F.col("destination")
    return parsed_df.groupBy("file_path", "table_name").agg(
        F.count_if(~destination.isin(REJECTED, SKIPPED)).alias("loaded_rows"),
        F.count_if(destination == REJECTED).alias("rejected_rows"),
    )


def _filter_by_destination(
    destinations: list[str], parsed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    # The generator blocks Catalyst's predicate pushdown, which would parse each line many times.
    barrier_df = parsed_df.selectExpr(
        *columns, "explode(array(destination)) AS destination"
    )
    return barrier_df.where(F.col("destination").isin(destinations)).drop("destination")


def _with_table_name(lines: DataFrame, entity: str | None) -> DataFrame:
    """Add the file stem as ``table_name``, optionally filtering to one entity's tables."""
    stem_sql = (
        "substring_index(left(file_path, length(file_path) - length('.csv')), '/', -1)"
    )
    tagged_df = lines.selectExpr("*", f"{stem_sql} AS table_name")
    if entity is None:
        return tagged_df
    # Unlike the stem predicate, the path suffix predicate is pushed down to the Parquet reader.
    predicates = [
        f"endswith(file_path, '{table.name}.csv') AND table_name = '{table.name}'"
        for table in get_entity_tables(entity)
    ]
    return tagged_df.where(" OR ".join(predicates))


def _repartition_for_parsing(lines: DataFrame) -> DataFrame:
    """Repartition input with too few splits for the cores; parsing far outweighs the shuffle."""
    spark = lines.sparkSession
    input_bytes = get_input_bytes(lines)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, input_bytes // _MIN_TASK_BYTES)
    if num_partitions < 2 or input_bytes > num_cores * SMALL_INPUT_BYTES.get(spark):
        return lines
    return lines.repartitionByRange(
        num_partitions, "table_name", "file_path", "line_no"
    )


def _field_positions(lines: DataFrame) -> DataFrame:
    """Map the table's slots to field positions for each file with a valid header."""
    header_sql = (
        f"translate(line_text, '{_HEADER_LETTERS.upper()}', '{_HEADER_LETTERS}')"
    )
    return (
        lines.where("line_no = 1")
        .withColumn("found", F.expr(split_fields(header_sql)))
        .where("sort_array(found) = sort_array(headings)")
        .selectExpr(
            "file_path",
            "transform(column_nos, it -> tinyint(array_position(found, headings[it]) - 1)) places",
        )
    )


def _field_sql(slot_index: int) -> str:
    return f"get(fields, places[{slot_index}])"


def _with_parsed_values(lines: DataFrame, slots: Sequence[Slot]) -> DataFrame:
    value_exprs = [
        f"{FIELD_PARSERS[data_type](_field_sql(index))} AS value_{index}"
        for index, (data_type, _) in enumerate(slots)
    ]
    return lines.withColumn("fields", F.expr(split_fields("line_text"))).selectExpr(
        "*", *value_exprs
    )


def _first_error_sql(slots: Sequence[Slot]) -> str:
    """Build SQL for a struct with a line's ``reason`` and ``bad_column``; null for a valid line."""
    slot_errors = ", ".join(
        f"""CASE WHEN value_{index} IS NOT NULL THEN NULL
                 WHEN NOT {is_null_token(_field_sql(index))} THEN 'bad_value'
                 WHEN required[{index}] THEN 'missing_value' END"""
        for index in range(len(slots))
    )

    def error_sql(reason: str, column_index: str = "int(NULL)") -> str:
        return f"struct({reason} AS reason, {column_index} AS number, names[{column_index}] AS bad_column)"

    # Error structs sort by reason (bad values before missing values), then by column position.
    return f"""CASE
        WHEN entity IS NULL THEN {error_sql("'unknown_table'")}
        WHEN places IS NULL OR NOT array_size(fields) <=> array_size(names)
        THEN {error_sql("'bad_layout'")}
        WHEN coalesce({slot_errors}) IS NOT NULL THEN array_min(zip_with(
            array({slot_errors}), column_nos, (why, at) -> IF(why IS NULL, NULL, {error_sql("why", "at")})
        )) END"""


def _value_columns(tables: Sequence[DeclaredTable], slots: Sequence[Slot]) -> list[str]:
    """Build a SQL expression for each column in ``tables`` that selects it from its slot."""
    clauses_by_column = defaultdict(str)
    for entity in dict.fromkeys(table.entity for table in tables):
        for slot, field in _entity_slots(entity).items():
            clauses_by_column[
                field.name
            ] += f" WHEN '{entity}' THEN value_{slots.index(slot)}"
    return [
        f"CASE entity{clauses} END AS {name}"
        for name, clauses in clauses_by_column.items()
    ]


def _entity_slots(entity: str) -> dict[Slot, StructField]:
    types = [field.dataType for field in ENTITY_SCHEMAS[entity]]
    return {
        (field.dataType, types[:index].count(field.dataType)): field
        for index, field in enumerate(ENTITY_SCHEMAS[entity])
    }


def _table_metadata(
    spark: SparkSession, tables: Sequence[DeclaredTable], slots: Sequence[Slot]
) -> DataFrame:
    """Return each table's column names, CSV headers and slot-to-column mapping."""

    def to_metadata_row(table: DeclaredTable) -> tuple:
        names = table.schema.names
        fields = [_entity_slots(table.entity).get(slot) for slot in slots]
        return (
            table.name,
            table.entity,
            names,
            [CSV_COLUMN_NAMES.get(name, name).lower() for name in names],
            [field and names.index(field.name) for field in fields],
            [field and not field.nullable for field in fields],
        )

    schema = """table_name string, entity string, names array<string>, headings array<string>,
        column_nos array<int>, required array<boolean>"""
    return create_local_df(spark, map(to_metadata_row, tables), schema)
