"""Test the command-line interface."""

import pytest

from heatfeat.cli import JOBS, main
from heatfeat.features.plain_sql import GAS_FEATURES
from tests.compare import assert_matches_sql
from tests.tables import write_files

SEARCH_ARGS = [
    "--search",
    '{"settings": [{"depth": 1, "trees": 1}], "rule": {"max_trees": 1}}',
]
SUBMISSION_CSV = "NPLV,TST,C\n100,1600.0,0.5\n101,1690.0,0.5\n"


@pytest.fixture
def csv_folder(tmp_path):
    """Write synthetic input CSVs in which silicon content determines the temperature."""

    def make_analysis_lines(heats):
        header = "NPLV,SI,VES,T,MN,S,P,CR,NI,CU,V,TI,DATA_ZAMERA"
        return [header, *(f"{n},{n % 2},0,0,0,0,0,0,0,0,0,0," for n in heats)]

    files = {
        "target_train.csv": [
            "NPLV,TST,C",
            *(f"{n},{1600 + n % 2 * 90},0.5" for n in range(60)),
        ],
        "sample_submission.csv": ["NPLV,TST,C", "101,0,0", "100,0,0", "x,0,0"],
        "chugun_train.csv": make_analysis_lines(range(60)),
        "chugun_test.csv": make_analysis_lines([100, 101, 101]),
    }
    return write_files(tmp_path / "raw", files)


def test_job_accepts_options_and_saves_result(spark, awkward_shop, tmp_path):
    main(
        [
            "gas_features",
            awkward_shop,
            "--mode",
            "test",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    reference_sql = f"SELECT * FROM ({GAS_FEATURES}) WHERE dataset = 'test'"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), reference_sql, awkward_shop
    )


def test_previews_result_without_save_path(spark, awkward_shop, capsys):
    main(
        ["screen_target_heats", awkward_shop, "--excluded-heats", *map(str, range(14))]
    )
    assert "excluded" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
