"""Score submission files once lab results are available for their heats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.evaluation.metrics import hit_summary, with_hit_metrics
from heatfeat.features.targets import valid_targets
from heatfeat.ingest.records import accepted_rows, file_report, parse_lines
from heatfeat.operators.frames import move_columns_first, union_all
from heatfeat.operators.skew import lookup_join, many_to_many_join
from heatfeat.schemas import HEAT_KEY, LABELS
from heatfeat.shop import Shop
from heatfeat.sources.storage import materialize

# Submissions use the same file format as this table.
_SUBMISSION_TABLE = "target_train"


def parse_submissions(lines: DataFrame) -> DataFrame:
    """Parse and validate all ``.csv`` files with the ingestion rules, regardless of file name."""
    return materialize(
        parse_lines(lines, _SUBMISSION_TABLE, table_name=_SUBMISSION_TABLE)
    )


def submission_scores(shop: Shop, parsed: DataFrame) -> DataFrame:
    """Compute hits and errors per file, both ``overall`` and by steel ``grade``.

    A prediction is scored once per labelled row of its heat, and a null prediction is a miss.
    Heats present on only one side of the join are not scored. Every file gets an overall row.
    """
    train = shop.only("train")
    labelled = shop.hot_heats("target_train").join(
        valid_targets(train), train.grades, "left"
    )
    hits = with_hit_metrics(
        many_to_many_join(_extract_predictions(parsed), labelled, HEAT_KEY)
    )
    files = parsed.select("file_path").distinct()
    overall = files.join(hit_summary(hits, ["file_path"]), "file_path", "left")
    by_scope = {"overall": overall, "grade": hit_summary(hits, ["file_path", "grade"])}
    scores = union_all(
        df.withColumn("scope", F.lit(scope)) for scope, df in by_scope.items()
    )
    filled_scores = scores.fillna(0, ["samples", "tst_hits", "c_hits"])
    return move_columns_first(filled_scores, "file_path", "scope", "grade")


def count_unscored_lines(shop: Shop, parsed: DataFrame) -> DataFrame:
    """Count predictions, rejected lines and predictions with no matching label, per file."""
    labelled_keys = valid_targets(shop.only("train")).select(*HEAT_KEY).distinct()
    unscored = lookup_join(
        _extract_predictions(parsed), labelled_keys, HEAT_KEY, "left_anti"
    )
    counts = file_report(parsed).join(
        unscored.groupBy("file_path").count(), "file_path", "left"
    )
    return counts.selectExpr(
        "file_path",
        "loaded_rows AS predictions",
        "rejected_rows AS rejected_lines",
        "nvl(count, 0) AS unscored_predictions",
    )


def _extract_predictions(parsed: DataFrame) -> DataFrame:
    column_mapping = {label: f"pred_{label}" for label in LABELS}
    return accepted_rows(parsed, _SUBMISSION_TABLE).withColumnsRenamed(column_mapping)
