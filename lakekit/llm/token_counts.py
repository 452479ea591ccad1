"""Token counts of documents from the distinct pre-tokens of the corpus."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.pre_tokens import PreTokenizer
from lakekit.llm.storage import stored
from lakekit.sources.tables import read_table

GROUP_BYTES = 24 << 20


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers in few bytes: the four bytes of each are split into planes, most of which are zero."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch], path: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A row per group of documents: its distinct pre-tokens, and each document's pre-tokens with their frequencies."""
    pre = PreTokenizer(path)
    ids: list = []
    sizes: list[int] = []
    places: dict[str, int] = {}
    found: list[np.ndarray] = []

    def group() -> pa.RecordBatch:
        kinds = np.array([len(x) for x in found[::2]], dtype=np.int64)
        steps = np.concatenate([np.diff(x, prepend=0) for x in found[::2]]) if found else np.zeros(0, dtype=np.int64)
        uses = np.concatenate(found[1::2]) if found else steps
        row = [ids, sizes, list(places), _packed(kinds), _packed(steps), _packed(uses)]
        return pa.RecordBatch.from_arrays([pa.array([x], type=f.type) for x, f in zip(row, schema)], schema=schema)

    held = 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py() or ""
            words = pre.split(text)
            at = np.fromiter((places.setdefault(w, len(places)) for w in words), dtype=np.int64, count=len(words))
            ids.append(doc_id)
            sizes.append(len(text.encode()))
            found += np.unique(at, return_counts=True)
            held += sizes[-1]
            if held >= GROUP_BYTES:
                yield group()
                ids, sizes, places, found, held = [], [], {}, [], 0
    if ids:
        yield group()


def _count_pieces(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """The pieces of each pre-token; equal ones are adjacent and are encoded once.

    Place and pieces share one number (the upper and lower 32 bits): there is one for each
    pre-token of each group, and they are shuffled back to their groups.
    """
    pre = PreTokenizer(path)
    last, pieces = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch["word"])
        words = runs.values.to_pylist()
        known = bool(words) and words[0] == last
        counts = [pieces] * known + [len(ids) for ids in pre.encode(words[known:])]
        if words:
            last, pieces = words[-1], counts[-1]
        each = np.repeat(np.array(counts, dtype=np.int64), np.diff(np.r_[0, runs.run_ends.to_numpy()]).astype(np.int64))
        placed = batch["place"].to_numpy().astype(np.int64) << 32 | each
        yield pa.RecordBatch.from_arrays([batch["part"], pa.array(placed)], ["part", "pieces"])


def _sums(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = {name: batch[name][row] for name in batch.schema.names}
            kinds, steps, uses = (_unpacked(one[k].as_py()) for k in ("kinds", "steps", "uses"))
            ends = np.cumsum(kinds)
            # Places count from the document's own start, so what came before it is taken off.
            run = np.cumsum(steps)
            before = np.r_[0, run][np.r_[0, ends[:-1]]] if len(ends) else run
            places = run - np.repeat(before, kinds)
            pieces = np.zeros(int(places.max()) + 1 if len(places) else 1, dtype=np.int64)
            if one["pieces"].is_valid:
                placed = one["pieces"].values.to_numpy()
                pieces[placed >> 32] = placed & 0xFFFFFFFF
            sums = np.r_[0, np.cumsum(uses * pieces[places])]
            tokens = sums[ends] - sums[ends - kinds]
            yield pa.RecordBatch.from_arrays([one["ids"].values, one["sizes"].values, pa.array(tokens)], schema=schema)


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Bytes and tokens of every text under a byte-level BPE tokenizer (a ``.json`` file on every node).

    Groups of documents give their distinct pre-tokens and each document's frequencies.  The
    pre-tokens of all groups are sorted so that equal ones meet and are encoded once; the
    numbers of pieces go back to the groups and are summed by frequency.  A very common
    pre-token has one row for each group, however many documents hold it.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``.  A null text counts as empty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    id_arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    group = pa.schema([("ids", pa.list_(id_arrow)), ("sizes", pa.list_(pa.int64())), ("words", pa.list_(pa.string())),
                       ("kinds", pa.binary()), ("steps", pa.binary()), ("uses", pa.binary())])
    groups = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _frequencies(batches, tokenizer, group),
        f"ids array<{id_type}>, sizes array<long>, words array<string>, kinds binary, steps binary, uses binary")
    groups = stored(groups.withColumn("part", F.monotonically_increasing_id()), "pre-token-groups")
    words = groups.select("part", F.posexplode("words").alias("place", "word"))
    pieces = (words.repartition("word").sortWithinPartitions("word")
              .mapInArrow(lambda batches: _count_pieces(batches, tokenizer), "part long, pieces long")
              .groupBy("part").agg(F.collect_list("pieces").alias("pieces")))
    out = pa.schema([("doc_id", id_arrow), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])
    return groups.drop("words").join(pieces, "part", "left").drop("part").mapInArrow(
        lambda batches: _sums(batches, out), f"doc_id {id_type}, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Token counts of ``documents`` and whether each exceeds a context of ``limit`` tokens.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)
