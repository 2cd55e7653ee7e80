"""A small training table and a helper for counting the Spark jobs that a model fit runs."""

import random
import uuid
from contextlib import contextmanager

from pyspark.sql import functions as F

from heatfeat.operators.frames import create_local_df
from heatfeat.sources.storage import materialize

FEATURES = ["smooth", "skewed", "coarse", "gappy", "constant"]


def make_synthetic_table(spark):
    """Build a synthetic feature table with an interaction term, nulls and some triplicated rows."""
    rng, rows = random.Random(5), []
    for nplv in range(900):
        smooth = rng.gauss(0, 1)
        skewed = max(0.0, rng.gauss(-0.5, 1))
        coarse = rng.randrange(3)
        gappy = None if rng.random() < 0.2 else rng.random()
        tst = (
            1650
            + 20 * smooth * coarse
            + 15 * skewed
            + 25 * (gappy is None)
            + rng.gauss(0, 5)
        )
        c = 0.05 + 0.01 * abs(smooth) + rng.gauss(0, 0.005)
        rows += [(nplv, tst, c, smooth, skewed, coarse, gappy, 7.0)] * (
            3 if nplv % 7 == 0 else 1
        )
    schema = ", ".join(
        ["nplv bigint", *[f"{name} double" for name in ("tst", "c", *FEATURES)]]
    )
    feature_cols = [
        F.col(name).alias(name, metadata={"extractor": "made_up"}) for name in FEATURES
    ]
    return materialize(
        create_local_df(spark, rows, schema).select("nplv", "tst", "c", *feature_cols)
    )


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the Spark job IDs of the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
