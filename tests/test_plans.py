"""Tests for end-to-end job outputs and recovery after an interruption."""

import re

import pytest

from heatfeat.features.plain_sql import FEATURE_TABLES
from heatfeat.plans import plain_sql
from heatfeat.plans.refresh import refresh_training_table
from heatfeat.shop import Shop
from heatfeat.sources.storage import SharedPath
from heatfeat.sources.text import read_delivered_lines
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import stopped_at
from tests.tables import append_rows, write_tables


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    tables = generate_edge_case_tables(seed=4)
    lines = tables.pop("csv_lines")
    tables["target_train"].append({"nplv": 77, "tst": 1650.0, "c": 0.05})
    data_dir = write_tables(tmp_path / "data", **tables)

    def refresh():
        shop = Shop.from_folder(spark, data_dir)
        delivered_df = read_delivered_lines(spark, data_dir)
        return refresh_training_table(
            shop, delivered_df, SharedPath(spark, tmp_path / "out")
        )

    append_rows(
        data_dir, "csv_lines", [line for line in lines if "/d1/" in line["file_path"]]
    )
    with stopped_at(lambda path: path.endswith("1-changes")):
        refresh()
    append_rows(
        data_dir,
        "csv_lines",
        [line for line in lines if "/d1/" not in line["file_path"]],
    )
    result_df = refresh()
    expected_sql = (
        f"SELECT * EXCLUDE (dataset) FROM ({FEATURE_TABLES}) WHERE dataset = 'train'"
    )
    assert_matches_sql(
        result_df.drop("refreshed"),
        plain_sql.with_delivered_rows(expected_sql),
        data_dir,
    )
    assert 77 in {row.nplv for row in result_df.where("NOT refreshed").collect()}
    assert_same_rows(refresh().collect(), result_df.collect())
