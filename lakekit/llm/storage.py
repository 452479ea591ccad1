"""Intermediate tables in the folder that the whole cluster shares, and keys of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the table read back.

    Later steps start from the files, so a lost executor costs only its own tasks
    and no step evaluates ``df`` twice.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


ROW_KEY = ["row_a", "row_b"]


def row_key() -> list[Column]:
    """128 bits that tell rows apart by ``doc_id`` and ``text``, never null; rows that repeat both share them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return [F.xxhash64("doc_id", text).alias(ROW_KEY[0]), F.xxhash64(F.lit(1), text, "doc_id").alias(ROW_KEY[1])]


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key()`` is in ``keys``, one for each key, with the columns of ``docs``."""
    rows = docs.select(*row_key(), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(keys, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY).select("row.*")


def join_with_crowds(rows: DataFrame, facts: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` that have a key in ``facts`` (one row per key, with the ``count`` of rows that hold it), with its facts.

    Keys that more than a quarter of an average partition's rows hold are broadcast, so no task gets all rows of a
    common key.  There are at most four such keys per partition.
    """
    crowd = max(1, rows.count() // (4 * shuffle_partitions(rows.sparkSession)))
    common = F.broadcast(facts.where(F.col("count") > crowd).drop("count"))
    rest = rows.join(common.select(*on), on, "left_anti").join(facts.where(F.col("count") <= crowd).drop("count"), on)
    return rows.join(common, on).unionByName(rest)
