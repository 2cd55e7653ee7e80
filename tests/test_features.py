"""Test the feature table: worked examples, invariants, query plan and custom extractors."""

import logging
import re

import pytest
from pyspark.sql import functions as F

from heatfeat.features import plain_sql, queries
from heatfeat.features.table import LOG_EXTRACTORS, feature_table, model_inputs
from heatfeat.features.templates import SqlExtractor, run_sql
from heatfeat.shop import BLOW, Shop
from heatfeat.sources import storage
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import at, write_tables

HEAT_END_SECONDS = 1_000
EXTRACTORS = [
    queries.static_features,
    queries.operation_features,
    queries.addition_features,
    queries.gas_features,
    queries.blow_temperature_features,
    queries.sql_template_extractor,
]


def make_operation(name, start, end, **overrides):
    return {"nop": name, "vr_nach": at(start), "vr_kon": at(end), **overrides}


def drop(material, offset_seconds, weight, **overrides):
    return {
        "nmsyp": material,
        "dat_otd": at(offset_seconds),
        "vssyp": weight,
        **overrides,
    }


def sample(offset_seconds, temperature, **overrides):
    return {"gas_time": at(offset_seconds), "t": temperature, **overrides}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    """Return the feature rows for the worked examples, keyed by heat.

    Heat 1 is typical, 2 is duplicated, 3 has one gas sample and no blow, and 4 has no logs.
    """
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        target_train=[
            {"nplv": n, "tst": 1650.0, "c": 0.05} for n in (1, 2, 3, 4, 511135)
        ]
        + [{"nplv": 5, "tst": 1650.0}],
        plavki=[
            {"nplv": n, "plavka_vr_kon": at(HEAT_END_SECONDS)} for n in (1, 2, 2, 3, 4)
        ],
        chronom=[
            *[make_operation("Нагрев лома", 0, 59)] * 2,
            make_operation("Слив шлака", 0, 2.5),
            make_operation("Слив шлака", 0, 3.5),
            make_operation("Отсутствие чугуна", 0, 150),
            make_operation("Ожидание пробы", 0, HEAT_END_SECONDS, o2=7.0),
            make_operation(BLOW, 100, 200),
            make_operation(BLOW, 100, HEAT_END_SECONDS + 1, nplv=2),
            make_operation(BLOW, 150, 160, nplv=2, o2=5.0),
        ],
        sip=[
            drop("Уголь ТО", 1, 9.0),
            drop("ФЛЮМАГ", 1, 4.0),
            drop("изв_ЦОИ", HEAT_END_SECONDS, 1.0),
            drop("Уголь ТО", 1, 9.0, nplv=2),
        ],
        gas=[
            *[sample(100, 1.0), sample(150, 2.0), sample(200, 4.0), sample(201, 9.0)],
            *[
                sample(HEAT_END_SECONDS, 99.0),
                {"t": 99.0},
                sample(1, 99.0, dataset="test"),
            ],
            *[
                sample(100, 1.0, nplv=2),
                sample(150, 4.0, nplv=2),
                sample(5, 9.0, nplv=3),
            ],
        ],
    )
    rows = feature_table(Shop.from_folder(spark, data_dir), "train").collect()
    assert sorted(row.nplv for row in rows) == [1, 2, 2, 3, 4]
    return {row.nplv: row for row in rows}


@pytest.mark.parametrize(
    "heat, expected",
    [
        pytest.param(
            1, {"lom_nagrev_total_minutes": 0}, id="minutes are cut before summing"
        ),
        pytest.param(1, {"sliv_shlaka_total_sec": 6}, id="half seconds go to even"),
        pytest.param(
            1, {"ots_chugun_total_sec": 2}, id="one 'sec' feature holds minutes"
        ),
        pytest.param(
            1, {"ozhidanie_total_min": 0, "sum_o2": 0.0}, id="an operation at the end"
        ),
        pytest.param(1, {"uzvcoi_cnt": 0, "uzvcoi_avg": 0.0}, id="a drop at the end"),
        pytest.param(1, {"max_t": 9.0}, id="samples at the end, timeless or misfiled"),
        pytest.param(
            1, {"first_sip": "Уголь ТО", "last_sip": "ФЛЮМАГ"}, id="tied drops"
        ),
        pytest.param(1, {"ugol_std": 0.0}, id="a single drop"),
        pytest.param(
            1, {"percentile_10_produvka": 1.2}, id="a sample as the blow starts"
        ),
        pytest.param(
            1, {"percentile_90_produvka": 3.6}, id="a sample as the blow ends"
        ),
        pytest.param(
            2, {"ugol_sum": 18.0, "sum_o2": 10.0}, id="a second record doubles sums"
        ),
        pytest.param(
            2, {"avg_t_produvka": 3.0}, id="a sample in two blows counts twice"
        ),
        pytest.param(3, {"avg_t": 9.0, "srd_t": None}, id="a single sample"),
        pytest.param(3, {"min_t_produvka": None}, id="gas without a blow"),
        pytest.param(
            4, {"torcr_count": None, "ugol_cnt": None}, id="no log is not an empty log"
        ),
    ],
)
def test_worked_example(worked, heat, expected):
    assert {name: worked[heat][name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("mode", ["train", "test"])
def test_written_table_has_all_90_columns(spark, small_shop, tmp_path, caplog, mode):
    with caplog.at_level(logging.INFO, "heatfeat"):
        queries.write_feature_table(spark, small_shop, mode, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / f"{mode}_features"))
    reference_sql = f"SELECT * EXCLUDE (dataset) FROM ({plain_sql.FEATURE_TABLES})"
    assert_matches_sql(
        written_df, f"{reference_sql} WHERE dataset = '{mode}'", small_shop
    )
    assert len(written_df.columns) == 90
    assert f"84 features: {', '.join(model_inputs(written_df))}" in caplog.text


@pytest.mark.parametrize("extractor", EXTRACTORS, ids=lambda job: job.__name__)
def test_extractor_filters_by_mode_and_rejects_unknown_mode(
    spark, awkward_shop, extractor
):
    all_rows = extractor(spark, awkward_shop).collect()
    actual = extractor(spark, awkward_shop, "test").collect()
    assert_same_rows(actual, [row for row in all_rows if row.dataset == "test"])
    with pytest.raises(ValueError, match="unknown mode"):
        extractor(spark, awkward_shop, "valid")


def test_training_features_ignore_test_rows_and_events_after_heat_end(
    spark, awkward_shop, tmp_path
):
    tables = {
        name: [row for row in rows if row.get("dataset") != "test"]
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    tables["gas"] += [row | {"gas_time": at(1e7)} for row in tables["gas"]]
    tables["sip"] += [row | {"dat_otd": at(1e7)} for row in tables["sip"]]
    features_df = queries.train_feature_table(spark, write_tables(tmp_path, **tables))
    assert_matches_sql(features_df, plain_sql.TRAIN_FEATURE_TABLE, awkward_shop)


def test_excluded_heats_are_configurable(spark, awkward_shop):
    screened = queries.screen_target_heats(spark, awkward_shop, [511000]).collect()
    assert {row.nplv for row in screened if row.verdict == "excluded"} == {511000}


def test_plan_prunes_scans_and_avoids_python_udfs(
    spark, small_shop, either_route, capsys
):
    feature_table(Shop.from_folder(spark, small_shop), "train").explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|SinglePartition", plan)
    gas_scans = re.findall(
        r"gas.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert gas_scans
    for pushed_filters, read_schema in gas_scans:
        assert "EqualTo(dataset,train)" in pushed_filters
        assert "t_furmy_1" not in read_schema


class TestSqlTemplates:
    SCRAP = SqlExtractor(
        "SELECT nplv, sum(ves) AS scrap FROM lom_{mode} GROUP BY nplv {cond}"
    )

    @pytest.fixture
    def shop(self, spark, awkward_shop):
        return Shop.from_folder(spark, awkward_shop)

    def test_template_adds_model_inputs(self, shop, awkward_shop):
        features_df = feature_table(
            shop, "test", {**LOG_EXTRACTORS, "scrap": self.SCRAP}
        )
        assert model_inputs(features_df)[84:] == ["scrap"]
        reference_sql = """
            SELECT nplv, sum(ves) AS scrap FROM lom SEMI JOIN sample_submission USING (nplv)
            WHERE dataset = 'test' AND nplv <> 511135 GROUP BY nplv"""
        assert_matches_sql(
            features_df.select("nplv", "scrap").dropna().distinct(),
            reference_sql,
            awkward_shop,
        )

    def test_rejects_duplicate_feature_name(self, shop):
        conflicting_extractor = SqlExtractor("SELECT nplv, 1D AS VES FROM {target}")
        with pytest.raises(ValueError, match="used twice"):
            feature_table(shop, "train", {"clashing": conflicting_extractor})

    def test_trailing_clause_limits_preview_rows(self, spark, awkward_shop):
        preview_df = queries.sql_template_extractor(
            spark, awkward_shop, "train", cond="limit 2"
        )
        assert preview_df.count() == 2

    def test_query_supports_literal_braces_comments_and_ctes(self, shop):
        query = """WITH heats AS (SELECT nplv FROM TARGET_TRAIN) -- {six} digits
            SELECT count(*) FROM heats WHERE string(nplv) RLIKE '^[0-9]{6}$';"""
        expected = (
            shop["target_train"].where(F.col("nplv").between(100_000, 999_999)).count()
        )
        assert run_sql(shop, query).first()[0] == expected
        assert not shop.spark.catalog.tableExists("target_train")

    @pytest.mark.parametrize(
        "statement",
        [
            "DESCRIBE gas_train",
            "EXPLAIN SELECT t FROM gas_test",
            "SELECT 1 FROM lom_test; -- note",
        ],
    )
    def test_runs_arbitrary_statements_verbatim(self, shop, statement):
        assert run_sql(shop, statement).count() > 0

    def test_restores_existing_temp_view(self, spark, shop):
        spark.range(1).createTempView("lom_train")
        try:
            assert "ves" in run_sql(shop, "SELECT * FROM lom_train").columns
            assert spark.table("lom_train").collect() == [(0,)]
        finally:
            spark.catalog.dropTempView("lom_train")


def test_scratch_tables_are_removed_after_writing_features(
    spark, awkward_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        storage, "shared_root", lambda _: storage.SharedPath(spark, tmp_path)
    )
    queries.train_feature_table(spark, awkward_shop, str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["train_features"]
