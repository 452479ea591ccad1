"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.bk_tree import Forest, merge_labels
from lakekit.llm.components import components
from lakekit.llm.storage import ROW_KEY, keep_rows, row_key, stored
from lakekit.sources.tables import read_table

SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """A bit is set if it is set in over half the hashes of the text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at: at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _masks(radius: int) -> list[int]:
    """Masks of two of ``radius`` + 2 bit blocks: two fingerprints within ``radius`` agree on one of them at least."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [x | y for i, x in enumerate(blocks) for y in blocks[i + 1:]]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that join the near fingerprints of each shard, a spanning forest; shards arrive whole and sorted."""
    held = np.zeros((3, 0), dtype=np.int64)

    def joined(rows: np.ndarray) -> pa.RecordBatch:
        new = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)] if rows.shape[1] else np.zeros(0, dtype=bool)
        shard = np.cumsum(new)
        together = (np.bincount(shard)[shard] > 1) if len(shard) else new
        prints, labels = rows[2, together].view(np.uint64), np.arange(together.sum())
        if len(prints):
            for a, b in Forest(shard[together], prints).links(radius):
                labels = merge_labels(labels, a, b)
        child = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(prints[child].view(np.int64)), pa.array(prints[labels[child]].view(np.int64))], ["a", "b"])

    for batch in batches:
        held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        last = (held[:2] != held[:2, -1:]).any(axis=0)
        done = int(last.nonzero()[0][-1]) + 1 if last.any() else 0
        if done:
            yield joined(held[:, :done])
            held = held[:, done:]
    yield joined(held)


def fingerprint_classes(prints: DataFrame, radius: int = 2) -> DataFrame:
    """The class of each fingerprint (``print``, distinct) that has another within ``radius`` bits, directly or by steps.

    Fingerprints are dealt to shards by pairs of bit blocks, so that each near pair meets
    in a shard.  A shard's BK-tree is built and searched in the task that holds the shard:
    it is not broadcast from the driver, where the fingerprints of a whole corpus don't fit.
    """
    shards = F.explode(F.array(*[F.struct(F.lit(i).cast("long").alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                                 for i, m in enumerate(_masks(radius))])).alias("shard")
    dealt = (prints.select("print", shards).select("shard.mask", "shard.bits", "print")
             .repartition("mask", "bits").sortWithinPartitions("mask", "bits", "print"))
    links = dealt.mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
    return components(links).withColumnRenamed("node", "print")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Classes of documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id`` (the smallest ``doc_id`` of the class), ``component`` (a number of the class)
    and the row's key.  Texts without words, null ones too, share the fingerprint 0.
    A class whose rows have no ids has no ``component_id``.
    """

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch[ROW_KEY[0]], batch[ROW_KEY[1]], pa.array(found)],
                                             ["doc_id", *ROW_KEY, "print"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.select("doc_id", "text", *row_key()).mapInArrow(
        prints_of, f"doc_id {id_type}, row_a long, row_b long, print long"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    classes = prints.join(fingerprint_classes(prints.select("print"), radius), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.select("print", "component").join(first, "component")
    return rows.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "component", *ROW_KEY)


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each class stays: the one with the smallest id (rows without an id come last)."""
    found = near_duplicates(docs, shingle, radius)
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)).alias("best")
    return keep_rows(docs, found.groupBy("component").agg(best).select(*[F.col(f"best.{k}") for k in ROW_KEY]))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and class of every document, by shingles of three words and two differing bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select("doc_id", "fingerprint", "component_id")
