"""Evaluation jobs that run on a data directory or a data lake."""

from pyspark.sql import DataFrame, SparkSession

from heatfeat.evaluation import folds, submissions
from heatfeat.evaluation.medians import cross_validate_by_grade, predict_by_grade
from heatfeat.features.targets import valid_targets
from heatfeat.sources.lake import open_shop
from heatfeat.sources.storage import resolve_work_dir, write_table
from heatfeat.sources.text import read_delivered_lines


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled heats to five balanced folds using a deterministic shuffle."""
    return folds.assign_folds(valid_targets(open_shop(spark, data_dir, "train")))


def score_submission(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score each submission file against the lab results, overall and by steel grade.

    ``files`` is a file or a directory, and defaults to the ``submission_lines`` table in the data
    directory. Counts of lines that could not be scored are written to the ``unscored_lines`` table.
    """
    lines = read_delivered_lines(spark, files or data_dir, "submission_lines")
    shop = open_shop(spark, data_dir)
    parsed = submissions.parse_submissions(lines)
    report_path = resolve_work_dir(spark, out_dir, "scores") / "unscored_lines"
    write_table(submissions.count_unscored_lines(shop, parsed), report_path)
    return submissions.submission_scores(shop, parsed)


def grade_median_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated hit rate of the grade-median baseline."""
    return cross_validate_by_grade(open_shop(spark, data_dir))
