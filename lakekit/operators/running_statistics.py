"""Column statistics of a growing table, kept up to date batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# 2^14 registers estimate distinct counts within about 1 %.
DISTINCT_BITS = 14
STATE_SCHEMA = ("column_name string, row_count long, null_count long, distinct_sketch binary, min_value double, "
                "max_value double, quantile_sketch binary, batch string")


def batch_statistics(rows: DataFrame, batch: str) -> DataFrame:
    """Mergeable statistics of each column of ``rows`` for each value of the column ``batch``, in one pass.

    Distinct values and quantiles are sketches of fixed size; minimum, maximum and quantiles are for numbers only.
    """
    parts = []
    for field in rows.schema.fields:
        if field.name == batch:
            continue
        value = F.col(f"`{field.name}`")
        number = value.cast("double") if isinstance(field.dataType, NumericType) else None
        nothing = F.lit(None)
        # The quantile sketch skips NaN, which is greater than every number; infinity takes its place.
        ranked = None if number is None else F.when(F.isnan(number), F.lit(float("inf"))).otherwise(number)
        parts.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(value.isNull()).alias("null_count"),
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_BITS).alias("distinct_sketch"),
            (nothing.cast("double") if number is None else F.min(number)).alias("min_value"),
            (nothing.cast("double") if number is None else F.max(number)).alias("max_value"),
            (nothing.cast("binary") if number is None else F.kll_sketch_agg_double(ranked)).alias("quantile_sketch")))
    return rows.groupBy(F.col(batch).alias("batch")).agg(F.array(*parts).alias("columns")).select(F.inline("columns"), "batch")


def add_batches(rows: DataFrame, batch: str, state_path: str) -> None:
    """Store the statistics of the batches in ``rows``; a batch that is stored already is replaced, so a replay counts once."""
    batch_statistics(rows, batch).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch").parquet(state_path)


def running_statistics(spark: SparkSession, state_path: str) -> DataFrame:
    """Statistics of the whole table after each stored batch, from the stored sketches alone.

    One row per ``through_batch`` and ``column_name``: exact ``row_count`` and ``null_count``, ``approx_distinct``, and for
    numbers ``min_value``, ``max_value`` and ``approx_median`` (NULL while every value is NULL).
    """
    state = spark.read.schema(STATE_SCHEMA).parquet(state_path)
    so_far = Window.partitionBy("column_name").orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = state.select(
        F.col("batch").alias("through_batch"), "column_name", F.sum("row_count").over(so_far).alias("row_count"),
        F.sum("null_count").over(so_far).alias("null_count"), F.hll_union_agg("distinct_sketch").over(so_far).alias("distinct"),
        F.min("min_value").over(so_far).alias("min_value"), F.max("max_value").over(so_far).alias("max_value"),
        F.kll_merge_agg_double("quantile_sketch").over(so_far).alias("quantiles"))
    middle = F.when(F.col("max_value").isNotNull(), F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5)))
    middle = F.when(F.isnan("max_value") & (middle == float("inf")), F.lit(float("nan"))).otherwise(middle)
    return merged.select("through_batch", "column_name", "row_count", "null_count",
                         F.hll_sketch_estimate("distinct").cast("double").alias("approx_distinct"),
                         "min_value", "max_value", middle.alias("approx_median"))
