"""Score a stream of prediction requests with pretrained models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.features.table import feature_table
from heatfeat.models.boosting import PREDICTION_SCHEMA, HeatModels
from heatfeat.schemas import HEAT_COLUMNS, LABELS
from heatfeat.shop import Shop
from heatfeat.sources.storage import materialize
from heatfeat.sources.upserts import UpsertTable
from heatfeat.streaming.runs import StreamRun


def score_requests(
    requests: DataFrame, shop: Shop, models: HeatModels, run: StreamRun
) -> DataFrame:
    """Deduplicate requests by ``nplv`` and score each requested test heat once.

    Features are built only for the heats in each micro-batch. Returns the predictions table.
    """
    table = UpsertTable(run.table, ["nplv"])

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        filtered_shop = _filter_to_requested_heats(shop, materialize(batch_df))
        table.upsert(models.predict(feature_table(filtered_shop, "test")), batch_id)

    run.each_batch(
        requests.selectExpr("'test' AS dataset", "nplv").dropDuplicates(), score_batch
    )
    return run.read_upserted(table, PREDICTION_SCHEMA)


def _filter_to_requested_heats(shop: Shop, heats: DataFrame) -> Shop:
    """Filter the shop to ``heats``, adding ``sample_submission`` placeholders for missing ones."""
    filtered_shop = shop.only_heats(heats)
    submission = filtered_shop["sample_submission"]
    missing_heats = heats.join(
        submission.select(*HEAT_COLUMNS).distinct(), list(HEAT_COLUMNS), "left_anti"
    )
    placeholders = missing_heats.withColumns(dict.fromkeys(LABELS, F.lit(0.0)))
    return filtered_shop.replacing(
        "sample_submission", submission.unionByName(placeholders)
    )
