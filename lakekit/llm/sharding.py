"""Placement of documents on shards through fixed virtual slots."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.llm.storage import stored
from lakekit.session import scratch_dir
from lakekit.sources.tables import read_table


def assign_slots(sizes: list[int], shards: int, current: list[int] | None = None, slack: float = 0.0) -> list[int]:
    """The shard of each slot, so that shards hold nearly equal bytes.

    Without ``current`` the largest slots are placed first, each on the emptiest shard.
    With it, only slots of shards above the mean (by more than ``slack`` of it) or of
    shards that no longer exist move; all others stay where they are.
    """
    target = sum(sizes) / shards * (1 + slack)
    loads, placed = [0] * shards, [-1] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda s: (-sizes[s], s))
    for s in order if current else ():
        if current[s] < shards and loads[current[s]] + sizes[s] <= target:
            placed[s] = current[s]
            loads[current[s]] += sizes[s]
    emptiest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(emptiest)
    for s in order:
        if placed[s] < 0:
            load, placed[s] = heapq.heappop(emptiest)
            heapq.heappush(emptiest, (load + sizes[s], placed[s]))
    return placed


class SlotMap:
    """The versions of a slot-to-shard map: one row per slot and version in a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/version={version}")

    def rebalance(self, sizes: DataFrame, slots: int, shards: int, version: int = 0) -> DataFrame:
        """Write ``version`` from the bytes per slot, moving as few slots of the version before as balance allows.

        The slots, a fixed number, are the only rows that reach the driver.
        """
        found = {r.slot: r.bytes for r in sizes.select("slot", "bytes").collect()}
        current = None
        if version:
            held = {r.slot: r.shard for r in self.read(version - 1).collect()}
            current = [held[s] for s in range(slots)]
        shard = F.get(F.lit(assign_slots([found.get(s, 0) for s in range(slots)], shards, current)), F.col("id").cast("int"))
        (self.spark.range(slots).select(F.col("id").alias("slot"), shard.alias("shard"))
         .coalesce(1).write.parquet(f"{self.path}/version={version}"))
        return self.read(version)


def shard_documents(docs: DataFrame, shards: int = 16, slots: int = 4096, slot_map: SlotMap | None = None,
                    version: int = 0) -> DataFrame:
    """Put every document on a shard so that shards hold nearly equal bytes.

    A record's slot is a hash of its id and never changes; a versioned map says which
    shard holds each slot, and only that map is edited when shards are rebalanced or added.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus one),
    ``text_crc32``, ``virtual_slot``, ``shard`` and ``position`` (from 0 without gaps in
    each shard).  A null text has no bytes; rows without an id share one slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot")), "slot-records")
    sizes = stored(rows.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n_rows")), "slot-sizes")
    if slot_map is None:
        slot_map = SlotMap(docs.sparkSession, scratch_dir(docs.sparkSession, "slot-map"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    places = slot_map.rebalance(sizes, slots, shards, version).join(sizes, "slot").select(
        "slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("within", within).join(F.broadcast(places), "slot").select(
        "doc_id", "size", "text_crc32", F.col("slot").alias("virtual_slot"), "shard",
        (F.col("first") + F.col("within") - 1).alias("position"))


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its place there, balanced by bytes over 16 shards."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
