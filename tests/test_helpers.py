from pyspark.sql import functions as F

from lakekit.operators.joins import broadcast_if_small
from lakekit.streaming.handlers import BATCH_ID_SHIFT, sequential_ids


def _plan(df):
    return df._jdf.queryExecution().analyzed().toString()


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in _plan(broadcast_if_small(small, max_rows=10)).lower()
    assert "broadcast" not in _plan(broadcast_if_small(big, max_rows=10)).lower()


def test_sequential_ids_are_dense_per_batch(spark):
    batch = spark.range(0, 1000, numPartitions=7).persist()
    ids = [r.id for r in sequential_ids(batch.withColumnRenamed("id", "v"), 3).select("id").collect()]
    base = 3 * 2**BATCH_ID_SHIFT
    assert sorted(ids) == list(range(base, base + 1000))
    empty = spark.range(0).withColumnRenamed("id", "v")
    assert sequential_ids(empty, 0).where(F.col("id").isNotNull()).count() == 0
