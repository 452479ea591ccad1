"""Files of compressed token ids: documents in order, in segments of range-coded blocks."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.llm.pre_tokens import Encoder
from lakekit.llm.range_coder import decode, encode
from lakekit.session import scratch_dir
from lakekit.sources.tables import read_table

SEGMENT_IDS = 8_000_000
TEXT_AT_ONCE = 1_000_000


def _segments(batches: Iterator[pa.RecordBatch], encoders: dict[str, Encoder], tokenizer: str, end_id: int,
              schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Segments of whole documents, in the order of arrival."""
    encoder = encoders.setdefault(tokenizer, None) or Encoder(tokenizer)
    encoders[tokenizer] = encoder
    part, number = TaskContext.get().partitionId(), 0
    doc_ids: list = []
    sizes: list[np.ndarray] = []
    ids: list[np.ndarray] = []

    def texts() -> Iterator[tuple[list, list[str]]]:
        names, held, chars = [], [], 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                names.append(name)
                held.append(text.as_py() or "")
                chars += len(held[-1])
                if chars >= TEXT_AT_ONCE:
                    yield names, held
                    names, held, chars = [], [], 0
        if names:
            yield names, held

    def segment() -> pa.RecordBatch:
        row = [part, number, doc_ids, np.concatenate(sizes), encode(np.concatenate(ids))]
        return pa.RecordBatch.from_arrays([pa.array([x], type=f.type) for x, f in zip(row, schema)], schema=schema)

    for names, held in texts():
        found, counts = encoder.encode(held)
        doc_ids += names
        sizes.append(counts + 1)
        ids.append(np.insert(found, np.cumsum(counts), end_id))
        if sum(map(len, ids)) >= SEGMENT_IDS:
            yield segment()
            doc_ids, sizes, ids, number = [], [], [], number + 1
    if doc_ids:
        yield segment()


def _id_types(docs: DataFrame) -> tuple[str, pa.DataType]:
    name = docs.schema["doc_id"].dataType.simpleString()
    return name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[name]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, order: list[Column] | None = None) -> None:
    """Write the token ids of every text, in ascending ``order``, each text followed by ``end_id``.

    ``path`` becomes a Parquet table with a row for each segment: its place (``part``, ``segment``),
    the ``doc_ids`` and ``sizes`` of its documents, and ``data`` (see ``range_coder``).  Null texts count
    as empty.  ``order`` is ``doc_id`` by default, so rows without an id come first; rows equal in it are
    ordered by a hash of their text.
    """
    id_type, id_arrow = _id_types(docs)
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(id_arrow)),
                        ("sizes", pa.list_(pa.int64())), ("data", pa.binary())])
    keys = [c.alias(f"order_{i}") for i, c in enumerate([*(order or [F.col("doc_id")]), F.xxhash64("text")])]
    names = [f"order_{i}" for i in range(len(keys))]
    # A Python worker unpacks a broadcast value once, so a task finds the words that earlier tasks of its worker have met.
    encoders = docs.sparkSession.sparkContext.broadcast({})
    (docs.select("doc_id", "text", *keys).repartitionByRange(*names)
     .sortWithinPartitions(*names).select("doc_id", "text")
     .mapInArrow(lambda batches: _segments(batches, encoders.value, tokenizer, end_id, schema),
                 f"part int, segment int, doc_ids array<{id_type}>, sizes array<long>, data binary")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit numbers).  Damaged blocks fail the read."""
    segments = spark.read.parquet(path)
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, sizes = batch["doc_ids"][row].values, batch["sizes"][row].values.to_numpy()
                data = decode(batch["data"][row].as_py()).astype("<u4", copy=False)
                ends = np.cumsum(sizes)
                for at in range(0, len(sizes), 1000):
                    low, high = ends[at] - sizes[at], ends[at: at + 1000]
                    offsets = np.r_[low, high] - low
                    ids = pa.Array.from_buffers(pa.large_binary(), len(high), [
                        None, pa.py_buffer((offsets * 4).astype(np.int64)), pa.py_buffer(data[low: high[-1]].tobytes())])
                    start = batch["first"][row].as_py() + high - sizes[at: at + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [names.slice(at, 1000), pa.array(start), pa.array(sizes[at: at + 1000]), ids.cast(pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = segments.select("part", "segment", size.alias("size"))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", before(Window.orderBy("part")).alias("part_first"))
    firsts = sizes.withColumn("first", before(Window.partitionBy("part").orderBy("segment"))).join(parts, "part").select(
        "part", "segment", (F.col("first") + F.col("part_first")).alias("first"))
    return segments.join(firsts, ["part", "segment"]).select("doc_ids", "sizes", "data", "first").mapInArrow(
        documents, f"doc_id {id_type}, start long, n_tokens long, ids binary")


def token_files(docs: DataFrame, tokenizer: str | None = None, path: str | None = None, end_id: int = 0,
                order: list[Column] | None = None) -> DataFrame:
    """Write the token ids of ``docs`` and describe each document from the files read back.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, ``path``
    to a new folder in the shared one, ``order`` to ascending ``doc_id``.  Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = path or scratch_dir(docs.sparkSession, "tokens") + "/ids"
    write_tokens(docs, tokenizer, path, end_id, order)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all ``documents``: where each document's ids are, and their checksum."""
    return token_files(read_table(spark, tables_dir, "documents"))
