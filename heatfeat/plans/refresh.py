"""Incremental refresh of a stored training table as new files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.concurrency import run_concurrently
from heatfeat.features.table import feature_table
from heatfeat.ingest.loader import Loader
from heatfeat.operators.frames import union_all
from heatfeat.schemas import DECLARED_TABLES, HEAT_COLUMNS
from heatfeat.shop import Shop
from heatfeat.sources.lake import Lake
from heatfeat.sources.storage import SharedPath, materialize, scratch_scope
from heatfeat.sources.upserts import UpsertTable

# Source tables for the training features.
TRAINING_SOURCES = [
    table
    for table in DECLARED_TABLES
    if table.dataset == "train" and table.entity not in ("lom", "produv")
]


def refresh_training_table(
    base_shop: Shop, lines_df: DataFrame, work_dir: SharedPath
) -> DataFrame:
    """Load new files and upsert recomputed features for only the affected heats.

    ``work_dir`` holds the feature table and a lake for the ingested rows. The lake is read together
    with the base tables, which are neither modified nor copied. The table's version is the number
    of loads applied, so each load is applied exactly once, even after an interruption.

    Returns the whole table; ``refreshed`` flags the heats affected by any load.
    """
    table = UpsertTable(work_dir / "train_features", ["nplv"])
    loader = Loader(Lake.at(work_dir / "lake"))

    def build_initial_table() -> None:
        if table.version is None:
            table.upsert(feature_table(base_shop, "train"), version=0)

    with scratch_scope():
        run_concurrently(
            base_shop.spark, build_initial_table, lambda: loader.load_new(lines_df)
        )
        loads = loader.loads
        if pending_loads := loads[table.version :]:
            affected_heats_df = union_all(
                load.rows(TRAINING_SOURCES).select(*HEAT_COLUMNS)
                for load in pending_loads
            )
            combined_shop = base_shop.plus(loader.lake.shop()).only("train")
            affected_shop = combined_shop.only_heats(
                materialize(affected_heats_df.distinct())
            )
            table.upsert(feature_table(affected_shop, "train"), version=len(loads))
    return (
        table.read_versioned()
        .withColumn("refreshed", F.col("version") > 0)
        .drop("version")
    )
