"""Split the all-pairs comparison within each bucket into tiles that fit in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatfeat.operators.skew import summary_join
from heatfeat.settings import SHUFFLE_PARTITIONS
from heatfeat.sources.storage import materialize

TILE_COLUMNS = ("low_block", "high_block")

# Below this block size, a tile does too little work to justify replicating its rows.
_MIN_ROWS_TO_SPLIT = 4096

# Several tiles per partition let hash partitioning balance the load across tasks.
_TILES_PER_PARTITION = 4


def replicate_to_tiles(
    df: DataFrame, keys: Sequence[str], block_rows: Column | int
) -> DataFrame:
    """Assign each row a ``block`` and replicate it to every tile that includes that block.

    Rows in a bucket have distinct ``node`` values and are hashed into blocks of up to about
    ``block_rows``, which may depend on the keys. A tile pairs a block with another block or with
    itself, and is identified by ``TILE_COLUMNS``. Every pair of rows in a bucket is therefore
    co-located in a tile of bounded size, regardless of the bucket's size.

    A bucket is shuffled once per block, and nearly all buckets have a single block. To limit
    shuffle volume, the block size is only reduced as needed to give every partition a few tiles.
    """
    bucket_sizes = df.groupBy(*keys).count().withColumn("most", F.lit(block_rows))
    large_buckets = materialize(
        bucket_sizes.where(f"count > least(most, {_MIN_ROWS_TO_SPLIT})")
    )
    num_pairs = large_buckets.agg(F.sum(F.pow("count", 2) / 2)).first()[0] or 0
    target_tiles = _TILES_PER_PARTITION * int(
        df.sparkSession.conf.get(SHUFFLE_PARTITIONS)
    )
    target_block_rows = max(
        math.ceil(math.sqrt(num_pairs / target_tiles)), _MIN_ROWS_TO_SPLIT
    )
    num_blocks_expr = f"int(ceil(count / least(most, {target_block_rows}))) AS blocks"
    split_buckets = large_buckets.selectExpr(*keys, num_blocks_expr).where("blocks > 1")
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        summary_join(df, split_buckets, keys, "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), num_blocks).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("blocks", "partner")
    )
