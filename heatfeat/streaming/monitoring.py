"""Monitor prediction accuracy as lab results arrive."""

from pyspark.sql import DataFrame

from heatfeat.evaluation.metrics import daily_hit_rate
from heatfeat.shop import Shop
from heatfeat.streaming.runs import StreamRun


def monitor_hit_rate(
    lab_results: DataFrame, predictions: DataFrame, shop: Shop, run: StreamRun
) -> DataFrame:
    """Maintain and return a table of the hit rate per production day.

    ``lab_results`` is a stream of ``target_train`` rows, and ``predictions`` has one row per heat.
    """
    streaming_shop = shop.replacing("target_train", lab_results)
    return run.upsert(daily_hit_rate(streaming_shop, predictions), ["shop_day"])
