"""Comparison of how values are distributed in successive periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakekit.operators.joins import broadcast_if_small
from lakekit.session import scratch_dir

# Two samples of one distribution lie further apart than this, scaled by their sizes, in 5 % of cases.
CRITICAL = 1.36


def value_drift(rows: DataFrame) -> DataFrame:
    """Compare the numbers of each period with those of the latest period before it that has any.

    ``rows`` has ``period`` (text that sorts by time) and ``value``; NULLs are left out and NaN is greater than every number.
    Returns ``period, previous_period, value_count``, ``distance`` (the greatest difference, over all values x, between the
    shares of values up to x; 0 to 1, NULL for the first period) and ``drifted`` (two-sample Kolmogorov-Smirnov test, 5 %).

    Equal values are counted before anything is sorted.  Shares are running sums over range partitions, each of which
    starts from the totals of those before it, so a period's values are never gathered in one task.
    """
    counts = rows.where(F.col("value").isNotNull() & F.col("period").isNotNull()).groupBy("period", "value").agg(
        F.count(F.lit(1)).alias("n"))
    path = scratch_dir(rows.sparkSession, "value-drift")
    counts.write.parquet(f"{path}/counts")
    counts = rows.sparkSession.read.parquet(f"{path}/counts")
    in_time = Window.orderBy("period")  # one row per period
    periods = counts.groupBy("period").agg(F.sum("n").alias("value_count")).select(
        "period", "value_count", F.lag("period").over(in_time).alias("previous_period"),
        F.lag("value_count").over(in_time).alias("previous_count"), F.lead("period").over(in_time).alias("next_period"))
    # A period's values count once for its own comparison and once for that of the next period.
    sides = counts.join(broadcast_if_small(periods.select("period", "next_period")), "period").select("value", F.inline(F.array(
        F.struct(F.col("period"), F.col("n").alias("own"), F.lit(0).cast("long").alias("before")),
        F.struct(F.col("next_period").alias("period"), F.lit(0).cast("long").alias("own"), F.col("n").alias("before")))))
    steps = sides.where(F.col("period").isNotNull()).groupBy("period", "value").agg(F.sum("own").alias("own"), F.sum("before").alias("before"))
    steps.repartitionByRange("period", "value").withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/steps")
    steps = rows.sparkSession.read.parquet(f"{path}/steps")
    earlier = Window.partitionBy("period").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = steps.groupBy("period", "part").agg(F.sum("own").alias("own"), F.sum("before").alias("before")).select(
        "period", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in ("own", "before")])
    so_far = Window.partitionBy("period", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = steps.select("period", "part", *[F.sum(c).over(so_far).alias(c) for c in ("own", "before")])
    sizes = broadcast_if_small(periods.select("period", "value_count", "previous_count"))
    gap = F.abs((F.col("own") + F.col("own_start")) / F.col("value_count") - (F.col("before") + F.col("before_start")) / F.col("previous_count"))
    distances = running.join(starts, ["period", "part"]).join(sizes, "period").groupBy("period").agg(F.max(gap).alias("distance"))
    n, m = F.col("value_count").cast("double"), F.col("previous_count").cast("double")
    return periods.join(distances, "period", "left").select(
        "period", "previous_period", "value_count", "distance",
        F.coalesce(F.col("distance") > CRITICAL * F.sqrt((n + m) / (n * m)), F.lit(False)).alias("drifted"))
