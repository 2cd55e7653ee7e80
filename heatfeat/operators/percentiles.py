"""Exact percentiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in the memory of one task. Here the
values are ranked first, by a sort that can spill and span tasks; a percentile is then a regular
aggregate that selects the values at the required ranks::

    rank_values(samples_df, keys, "t").groupBy(*keys).agg(percentile("t", 0.9))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatfeat.functions.statistics import WEIGHT
from heatfeat.operators.running import with_running_aggregates
from heatfeat.operators.skew import HotKeys
from heatfeat.sources.storage import materialize


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, hot: HotKeys | None = None
) -> DataFrame:
    """Rank the non-null values of ``value_col`` within each group, using row weights if present.

    The result has a ``weight``, which is 0 for nulls. If any key is hot, equal values are
    pre-aggregated before the sort. Sensors have few distinct readings, so each group then usually
    fits in one task.
    """
    weight = F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1)
    df = df.select(*keys, value_col, F.nvl2(value_col, weight, F.lit(0)).alias(WEIGHT))
    if hot is None:
        hot = HotKeys(df, keys)
    if hot:
        df = materialize(df.groupBy(*keys, value_col).agg(F.sum(WEIGHT).alias(WEIGHT)))
        hot = HotKeys(df, keys)
    return with_running_aggregates(df, keys, [value_col], sums=[WEIGHT], hot=hot)


def percentile(value_col: str, fraction: float) -> Column:
    """Interpolate linearly at zero-based position ``fraction * (n - 1)`` of the ranked values."""
    position = f"{fraction}D * ({WEIGHT}_total - 1)"
    lower = _value_at(value_col, f"floor({position})")
    upper = _value_at(value_col, f"ceil({position})")
    return F.expr(
        f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
    )


def lower_median(value_col: str) -> Column:
    """Return the median of the ranked values, taking the lower middle value for even counts."""
    return F.expr(_value_at(value_col, f"({WEIGHT}_total - 1) DIV 2"))


def _value_at(value_col: str, position: str) -> str:
    return f"max(IF({WEIGHT}_before <= {position}, {value_col}, NULL))"
