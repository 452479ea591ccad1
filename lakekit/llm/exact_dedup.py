"""Exact de-duplication by sorting documents on their content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.llm.storage import shuffle_partitions, stored
from lakekit.sources.tables import read_table


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once all ASCII white space is deleted.

    Sampled splitters range-partition the normalised texts, each partition is sorted
    (spilling to disk as needed), and neighbours are compared in full.  Splitters look
    at the first characters and a hash, so that the sample stays small however long
    the texts are.  A text with more than a quarter of a partition's rows is dealt out
    over all partitions and its parts are put together again by digest; at most four
    such texts per partition exist, which bounds the broadcast tables.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the row that stays: most
    characters in the original text, then the smallest ``doc_id``), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text).  A null text counts as empty;
    null ids come after all others; of rows that repeat an id and text one is kept.
    """
    parts = shuffle_partitions(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.length(text).alias("chars"),
                       F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("body"))
    rows = rows.withColumn("body_hash", F.xxhash64("body"))

    crowd = max(1, docs.count() // (4 * parts))
    crowded = stored(rows.groupBy("body_hash").count().where(F.col("count") > crowd)
                     .select("body_hash", F.lit(True).alias("crowded")), "crowded-texts")
    rows = (rows.join(F.broadcast(crowded), "body_hash", "left")
            .withColumn("deal", F.when(F.col("crowded"), F.pmod(F.xxhash64("doc_id"), F.lit(parts))).otherwise(0))
            .withColumn("head", F.substring("body", 1, 16)))

    placed = rows.repartitionByRange("head", "body_hash", "deal")
    run = Window.partitionBy("head", "body_hash", "deal", "body").orderBy(
        F.col("chars").desc(), F.col("doc_id").asc_nulls_last())
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = stored(placed.select(
        "doc_id", "crowded", F.sha2("body", 256).alias("text_sha256"),
        F.first("doc_id").over(whole).alias("keep_id"), F.first("chars").over(whole).alias("keep_chars"),
        F.count(F.lit(1)).over(whole).alias("group_size"), (F.row_number().over(run) == 1).alias("kept"),
    ), "text-runs")

    best = F.struct((-F.col("keep_chars")).alias("order"), F.col("keep_id").isNull().alias("unnamed"),
                    F.col("keep_id").alias("id"))
    totals = (runs.where(F.col("crowded") & F.col("kept")).groupBy("text_sha256")
              .agg(F.min(best).alias("best"), F.sum("group_size").alias("all_rows")))
    keep = F.when(F.col("best").isNotNull(), F.col("best.id")).otherwise(F.col("keep_id"))
    return runs.join(F.broadcast(totals), "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("all_rows", "group_size").alias("group_size"),
        (F.col("kept") & F.col("doc_id").eqNullSafe(keep)).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each text stays, over all of ``documents``."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH bodies AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS body
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(body) AS text_sha256
FROM bodies WINDOW best AS (PARTITION BY body ORDER BY chars DESC, doc_id NULLS LAST)
"""
