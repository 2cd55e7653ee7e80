"""Entry points that run the end-to-end jobs on a data directory.

Each job persists its stages in ``out_dir``, by default a new directory on shared storage. To resume
an interrupted job, rerun it with the same ``out_dir`` and ``run_name``.
"""

from pyspark.sql import DataFrame, SparkSession

from heatfeat.features.table import OVERVIEW_COLUMNS, feature_table
from heatfeat.ingest.loader import Loader
from heatfeat.plans.refresh import refresh_training_table
from heatfeat.schemas import ENTITY_SCHEMAS
from heatfeat.shop import Shop, table_path
from heatfeat.sources.lake import DATABASE_PREFIX, DEFAULT_DATABASE, Lake, open_shop
from heatfeat.sources.storage import SharedPath, read_or_build_table, resolve_work_dir
from heatfeat.sources.text import read_delivered_lines


def csv_to_train_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV files into empty tables and write a training table from only those rows."""
    shop, snapshot_dir = _load_new_files(
        data_dir, resolve_work_dir(spark, out_dir, "features")
    )
    features_df = read_or_build_table(
        snapshot_dir / "train_features", lambda: feature_table(shop, "train")
    )
    return features_df.select(*OVERVIEW_COLUMNS)


def refresh_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored training table, recomputing only heats with new data."""
    features_df = refresh_training_table(
        Shop.from_folder(spark, data_dir),
        read_delivered_lines(spark, data_dir),
        resolve_work_dir(spark, out_dir, "refresh"),
    )
    return features_df.select(*OVERVIEW_COLUMNS, "refreshed")


def _load_new_files(data_dir: str, work_dir: SharedPath) -> tuple[Shop, SharedPath]:
    """Load new files; return all rows loaded so far and the output directory for that snapshot."""
    loader = Loader(Lake.at(work_dir / "lake"))
    loader.load_new(read_delivered_lines(work_dir.spark, data_dir))
    return loader.lake.shop(), work_dir / f"after-load-{len(loader.loads)}"
