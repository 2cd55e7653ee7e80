"""Test parsing of CSV fields, lines and files. All malformed input here is synthetic."""

import codecs
import csv
import gzip
import io
import math
import re
from datetime import datetime
from decimal import Decimal

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from heatfeat.functions.csv_fields import FIELD_PARSERS, split_fields
from heatfeat.ingest import plain_sql, queries, records
from heatfeat.operators.frames import create_local_df
from heatfeat.schemas import LINES_SCHEMA, NUMBER, TIME, WHOLE
from heatfeat.settings import overridden
from heatfeat.sources.text import read_delivered_lines
from tests.awkward import EDGE_CASE_FIELDS, generate_edge_case_files
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.tables import to_line_rows, write_files, write_tables

# Batch many strings into each example, because every example triggers a Spark job.
batch_settings = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def batches_of(elements):
    return st.lists(elements, min_size=100, max_size=200)


def evaluate(spark, build_expr, texts):
    df = create_local_df(spark, [[text] for text in texts], "text string")
    return [value for (value,) in df.selectExpr(build_expr("text")).collect()]


def parse_decimal(text):
    stripped = text.strip(" ")
    is_decimal = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped, re.ASCII
    )
    return Decimal(stripped) if is_decimal else None


@batch_settings
@example(
    [
        *EDGE_CASE_FIELDS,
        "9" * 400,
        "0." + "0" * 400 + "1e401",
        "0e99999999999",
        "1e99999999999",
    ]
)
@given(batches_of(st.text("0019.-+eE ", max_size=8)))
def test_numeric_parsing_matches_decimal_reference(spark, texts):
    decimals = [parse_decimal(text) for text in texts]
    expected_doubles = [
        None if x is None or math.isinf(x) else float(x) for x in decimals
    ]
    in_long_range = [
        x if x is not None and -(2**63) <= x < 2**63 else None for x in decimals
    ]
    expected_longs = [
        int(x) if x is not None and x == x.to_integral() else None
        for x in in_long_range
    ]
    assert evaluate(spark, FIELD_PARSERS[NUMBER], texts) == expected_doubles
    assert evaluate(spark, FIELD_PARSERS[WHOLE], texts) == expected_longs


@batch_settings
@example([["", ""], ['"' * 50_000, "," * 50_000], ["x"] * 20_000 + ['"']])
@given(batches_of(st.lists(st.text("a,\"\\ Я😀'", max_size=4), min_size=1, max_size=4)))
def test_csv_fields_round_trip(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    assert evaluate(spark, split_fields, buffer.getvalue().splitlines()) == rows


def test_malformed_quoting_returns_null(spark):
    malformed_lines = ['"open', 'in"side', '"a"b', ' "a"', '"a" ,b', 'a,"""']
    assert evaluate(spark, split_fields, malformed_lines) == [None] * len(
        malformed_lines
    )


def test_parses_only_valid_wall_clock_timestamps(spark):
    cases = {
        "2023-03-26 02:30:00": datetime(2023, 3, 26, 2, 30),
        " 2024-02-29 23:59:59.000001 ": datetime(2024, 2, 29, 23, 59, 59, 1),
        "1582-10-10 00:00:00.5": datetime(1582, 10, 10, 0, 0, 0, 500_000),
        **dict.fromkeys(
            ["2023-02-29 00:00:00", "2023-01-01 00:00:60", "2023-1-1 00:00:00"]
        ),
        **dict.fromkeys(
            ["2023-01-01", "2023-01-01 00:00:00.", "2023-01-01 00:00:00+01", "now"]
        ),
    }
    assert evaluate(spark, FIELD_PARSERS[TIME], cases) == list(cases.values())


def test_rejected_line_reports_first_error_in_schema_order(spark):
    expected_errors = {
        "1.5,x,2,7": None,
        "1.5,x,2": ("bad_layout", None),
        'oops,"x,2,7': ("bad_layout", None),
        "VES,NML,VDL,NPLV": ("bad_value", "nplv"),
        "NaN,x,2.5,7": ("bad_value", "vdl"),
        "NaN,x,2,NA": ("bad_value", "ves"),
        '.," None ",2,7': ("missing_value", "nml"),
    }
    lines = to_line_rows({"d/lom_test.csv": ["VES,NML,VDL,NPLV", *expected_errors, ""]})
    parsed_df = records.parse_lines(
        create_local_df(spark, [row.values() for row in lines], LINES_SCHEMA)
    )
    rejected = records.rejected_lines(parsed_df).collect()
    assert {row.line_text: (row.reason, row.bad_column) for row in rejected} == {
        line: error for line, error in expected_errors.items() if error
    }
    accepted = records.accepted_rows(parsed_df, "lom").collect()
    assert accepted == [("d/lom_test.csv", 2, "test", 7, 2, "x", 1.5)]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, either_route):
    texts = [f"строка {line_no}" if line_no % 9 else "" for line_no in range(1, 301)]
    (tmp_path / "a.csv").write_bytes(codecs.BOM_UTF8 + "\r\n".join(texts).encode())
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"not read"))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines = (
            read_delivered_lines(spark, str(tmp_path))
            .select("line_no", "line_text")
            .collect()
        )
    assert sorted(lines) == list(enumerate(texts, start=1))


def test_parallel_load_preserves_all_lines(spark, large_shop, tmp_path):
    report_df = queries.load_csv_folder(spark, large_shop, "shared_out", str(tmp_path))
    assert_matches_sql(report_df, plain_sql.FILE_REPORT, large_shop)


def test_loading_raw_files_matches_csv_lines_table(spark, tmp_path):
    files = generate_edge_case_files(seed=2)
    table_dir = write_tables(tmp_path / "table", csv_lines=to_line_rows(files))
    csv_dir = write_files(tmp_path / "files", files)
    report_df = queries.load_csv_folder(
        spark, csv_dir, "from_files", str(tmp_path / "lake")
    )
    actual = [
        (row.file_path.partition(f"{csv_dir}/")[2], *row[1:])
        for row in report_df.collect()
    ]
    assert_same_rows(actual, fetch_sql_rows(plain_sql.FILE_REPORT, table_dir))
