"""Range filters that prune the scan of a large table when only a few keys are needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most about 2 ** _RANGE_BITS ranges, regardless of the number of keys.
_RANGE_BITS = 5


def build_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate matching all values of the integer ``key`` in ``keys_df``, and few others.

    Unlike a join, it is pushed down to the Parquet reader, which skips non-matching row groups.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bin_index = F.shiftright(
        key, max((max_key - min_key).bit_length() - _RANGE_BITS, 0)
    )
    ranges = sorted(
        keys_df.groupBy(bin_index).agg(F.min(key), F.max(key)).dropna().collect()
    )
    return F.expr(
        " OR ".join(f"{key} >= {low}L AND {key} <= {high}L" for _, low, high in ranges)
    )
