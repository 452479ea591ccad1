"""Removal of passages that occur more than once, by parsing documents relative to all others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.storage import join_with_crowds, shuffle_partitions, stored
from lakekit.sources.tables import read_table

# Odd multipliers of the rolling hashes.
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))

# The end of a span that takes a whole text, however long.
WHOLE = 1 << 40


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def run_hashes(words: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """A hash of every run of ``length`` words, put together from runs of powers of two."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    mixed = (words ^ (words >> np.uint64(29))) * factor
    total, done, piece, size = np.zeros(count, dtype=np.uint64), 0, mixed, 1
    while done < length:
        if length & size:
            total = total * factor ** np.uint64(size) + piece[done: done + count]
            done += size
        piece, size = piece[:-size] * factor ** np.uint64(size) + piece[size:], 2 * size
    total ^= total >> np.uint64(32)
    total *= FACTORS[1]
    return total ^ (total >> np.uint64(29))


def least_in_runs(values: np.ndarray, length: int) -> np.ndarray:
    """Position of the smallest value (the first of equals) in every run of ``length`` values."""
    at, size = np.arange(len(values)), 1
    while size < length:
        step = min(size, length - size)
        left, right = at[:-step], at[step:]
        at, size = np.where(values[right] < values[left], right, left), size + step
    return at


def reference_blocks(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The blocks by which a text is indexed: hash, position, and the first and last window each stands for.

    A block is half a window long.  Each window picks the block with the smallest hash of those inside it, so equal
    windows pick equal blocks wherever they stand, and the blocks picked in a row leave no word between them.
    """
    block = (window + 1) // 2
    if len(words) < window:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    hashes = run_hashes(words, block, FACTORS[0])
    picked = least_in_runs(hashes, window - block + 1)
    first = np.flatnonzero(np.r_[True, picked[1:] != picked[:-1]])
    last = np.r_[first[1:], len(picked)] - 1
    return hashes[picked[first]].view(np.int64), picked[first], first, last


def _factors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Extend each block greedily: a factor goes on while the next block follows in the reference at the same distance."""
    block = (window + 1) // 2
    for batch in batches:
        if not batch.num_rows:
            continue
        text, position, ahead = (batch[c].to_numpy() for c in ("text", "position", "ahead"))
        new = np.r_[True, (text[1:] != text[:-1]) | (ahead[1:] != ahead[:-1]) | (position[1:] - position[:-1] > block)]
        factor = np.cumsum(new) - 1
        start = position[new]
        end = position[np.r_[np.flatnonzero(new)[1:], len(new)] - 1] + block
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("text", "block", "first", "last")), pa.array(start[factor]), pa.array(end[factor])],
            ["text", "block", "first", "last", "start", "end"])


def _ranges(lists: pa.Array) -> Iterator[np.ndarray]:
    """Each list of pairs as an array with a row per pair."""
    for pairs in lists:
        values = pairs.values
        yield np.zeros((0, 2), dtype=np.int64) if values is None else np.stack([values.field(i).to_numpy() for i in (0, 1)], axis=1)


def _covered(size: int, ranges: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in a range (end excluded)."""
    ranges = np.minimum(ranges, size)
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, ranges[:, 0], 1)
    np.add.at(edges, ranges[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Spans of words (``start``, ``end`` excluded) of each ``text`` (its key) that repeat elsewhere, as far as they are
    covered by windows of ``window`` words.  ``texts`` has ``text`` and ``body``; rows with the same key are one text."""
    place = F.col("text") + F.col("position")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [reference_blocks(word_hashes(body.as_py().encode().split()), window) for body in batch["body"]]
            sizes = [len(f[0]) for f in found]
            if sum(sizes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(batch["text"].to_numpy(), sizes)), *(pa.array(np.concatenate(c)) for c in zip(*found))],
                    ["text", "block", "position", "first", "last"])

    blocks = stored(texts.select("text", "body").mapInArrow(index, "text long, block long, position long, first long, last long"), "blocks")
    # The reference of a block is the first place in the corpus that holds it; that of the first place is the last one.
    places = stored(blocks.groupBy("block").agg(
        F.min(place).alias("first_place"), F.max(place).alias("last_place"), F.count(F.lit(1)).alias("count"))
        .where("first_place < last_place"), "repeated-blocks")
    reference = F.when(place == F.col("first_place"), F.col("last_place")).otherwise(F.col("first_place"))
    matched = join_with_crowds(blocks, places, ["block"]).select(
        "text", "block", "position", "first", "last", (reference - place).alias("ahead"))
    parsed = stored(matched.repartition("text").sortWithinPartitions("text", "position").mapInArrow(
        lambda batches: _factors(batches, window), "text long, block long, first long, last long, start long, end long"), "factors")
    long_factors = parsed.where(F.col("end") - F.col("start") >= window).select("text", "start", "end").distinct()

    # Windows that reach over the boundary of a factor may still repeat in a third place: all windows of such blocks are compared.
    crosses = (F.col("first") < F.col("start")) | (F.col("last") + window > F.col("end"))
    at_boundary = stored(parsed.groupBy("block").agg(F.count(F.lit(1)).alias("count"), F.max(crosses).alias("crosses"))
                         .where("crosses").drop("crosses"), "boundary-blocks")
    asked = (join_with_crowds(parsed, at_boundary, ["block"]).select("text", "first", (F.col("last") + 1).alias("last")).distinct()
             .groupBy("text").agg(F.collect_list(F.struct("first", "last")).alias("asked")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, body, ranges in zip(batch["text"].to_pylist(), batch["body"], _ranges(batch["asked"])):
                words = word_hashes(body.as_py().encode().split())
                start = np.flatnonzero(_covered(len(words), ranges))
                found.append((np.full(len(start), text), start, *(run_hashes(words, window, f)[start].view(np.int64) for f in FACTORS)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["text", "position", "window_a", "window_b"])

    compared = stored(texts.join(asked, "text").select("text", "body", "asked").mapInArrow(
        windows, "text long, position long, window_a long, window_b long"), "boundary-windows")
    repeated = stored(compared.groupBy("window_a", "window_b").agg(
        F.min(place).alias("first_place"), F.max(place).alias("last_place"), F.count(F.lit(1)).alias("count"))
        .where("first_place < last_place").drop("first_place", "last_place"), "repeated-windows")
    crossing = join_with_crowds(compared, repeated, ["window_a", "window_b"]).select(
        "text", F.col("position").alias("start"), (F.col("position") + window).alias("end")).distinct()
    return long_factors.unionAll(crossing)


def repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also starts anywhere else, in any document.

    Each document is parsed relative to all texts (relative Lempel-Ziv): blocks of words are indexed by hash, and a block found
    elsewhere is extended to the longest factor that runs in step with that place.  Factors of at least ``window``
    words are repeated passages.  Runs that cross the boundary of a factor are compared one by one, so none is missed.
    Copies of a whole text repeat as one factor.  A text with more than a quarter of a partition's rows takes
    part once and its rows are dealt out; at most four such texts per partition exist, which bounds the broadcast table.

    Returns one row per input row: ``doc_id``, ``text`` (the words that stay, joined by spaces), ``n_words`` (before) and
    ``n_removed``.  Words are separated by ASCII white space.  A null text has no words.  Rows that repeat an id and text repeat each other too.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    # 62 bits of a text's hash, so that positions can be added and places subtracted within a long.
    rows = rows.withColumn("text", F.shiftright(F.xxhash64("body"), 2))
    copies = stored(rows.groupBy("text").count().where("count > 1"), "copied-texts")
    crowd = max(1, docs.count() // (4 * shuffle_partitions(docs.sparkSession)))
    crowded = F.broadcast(copies.where(F.col("count") > crowd).select("text", F.lit(True).alias("crowded")))
    once = rows.join(crowded, "text", "left_anti").select("text", "body").unionAll(
        rows.join(crowded, "text", "left_semi").groupBy("text").agg(F.first("body").alias("body")))

    spans = repeated_spans(once, window).unionAll(
        copies.where(F.col("count") <= crowd).select("text", F.lit(0).cast("long"), F.lit(WHOLE)))
    spans = spans.groupBy("text").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for body, ranges in zip(batch["body"], _ranges(batch["spans"])):
                words = body.as_py().encode().split()
                gone = _covered(len(words), ranges if len(words) >= window else ranges[:0])
                texts.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words).decode())
                counts.append(len(words))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                             ["doc_id", "text", "n_words", "n_removed"])

    # Rows of crowded texts need no spans; a key of their own spreads them.
    dealt = rows.join(crowded, "text", "left").withColumn("text", F.when(F.col("crowded"), F.xxhash64("text", "doc_id")).otherwise(F.col("text")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    whole = F.when(F.col("crowded"), F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(WHOLE).alias("end"))))
    return dealt.join(spans, "text", "left").select("doc_id", "body", F.coalesce("spans", whole).alias("spans")).mapInArrow(
        cut, f"doc_id {id_type}, text string, n_words long, n_removed long")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed per document and a digest of those that stay, over all of ``documents``: windows of 35 words."""
    return repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
