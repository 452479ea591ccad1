"""How filters of documents interact: what each removes in every order of application."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
NAMES = "ABCDE"
MEASURES = ["documents", "good", "toxic"]


def text_failures() -> list[Column]:
    """Filters A to D over ``text``, ``words`` and ``distinct_words``; true where a document fails.

    A: under 50 words.  B: under 65 % distinct words.  C: over 5 % of the characters are A-Z.
    D: holds one of ``#$%&*|``.
    """
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return [F.col("words") < 50, 100 * F.col("distinct_words") < 65 * F.col("words"),
            100 * capitals > 5 * F.length("text"), F.col("text").rlike(r"[#$%&*|]")]


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` and by the set of filters that they fail (``mask``, bit i for filter i).

    The last filter (E) fails copies: a text that a smaller ``doc_id`` holds too.  Copies are
    first counted per text, part and label, so a text with very many copies is a few rows.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("list", F.array_remove(F.split("text", SPACES), "")).select(
        "doc_id", "part", "text", F.size("list").alias("words"), F.size(F.array_distinct("list")).alias("distinct_words"))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures())]
    rows = texts.select("doc_id", "part", F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b"),
                        sum(bits[1:], bits[0]).alias("mask"))

    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["text_a", "text_b", "part", "mask", "good", "toxic"]
    rows = rows.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]).groupBy("doc_id", *kind).count()
    kinds = rows.groupBy(*kind).agg(F.sum("count").alias("rows"), F.min("doc_id").alias("first"),
                                    F.min_by("count", "doc_id").alias("rows_of_first"))
    first = F.min("first").over(Window.partitionBy("text_a", "text_b"))
    originals = F.when(first.isNull(), F.col("rows")).when(F.col("first") == first, F.col("rows_of_first")).otherwise(0)
    split = F.inline(F.array(F.struct("mask", F.col("originals").alias("rows")), F.struct(
        (F.col("mask") + (1 << 4)).alias("mask"), (F.col("rows") - F.col("originals")).alias("rows"))))
    cells = kinds.withColumn("originals", originals).select("part", "good", "toxic", split)
    return cells.groupBy("part", "mask").agg(F.sum("rows").alias("documents"), F.sum(F.col("rows") * F.col("good")).alias("good"),
                                             F.sum(F.col("rows") * F.col("toxic")).alias("toxic"))


def subset_states(cells: np.ndarray) -> np.ndarray:
    """What every subset of the filters leaves, from counts by failure mask (a row per mask; any number of columns).

    The subsets are walked in Gray-code order, which switches one filter at a time.  Each
    cell counts the active filters that it fails; the running survivors change only by
    cells whose counter leaves or reaches zero.
    """
    masks = np.arange(len(cells))
    failed = np.zeros(len(cells), dtype=np.int64)
    survivors = cells.sum(axis=0)
    states = np.empty_like(cells)
    states[0] = survivors
    subset = 0
    for turn in range(1, len(cells)):
        switched = turn & -turn
        subset ^= switched
        hit = (masks & switched) > 0
        if subset & switched:
            survivors = survivors - cells[hit & (failed == 0)].sum(axis=0)
            failed[hit] += 1
        else:
            failed[hit] -= 1
            survivors = survivors + cells[hit & (failed == 0)].sum(axis=0)
        states[subset] = survivors
    return states


def _steps() -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Per order and step: the order, the step's filter, and the subsets active before and after it."""
    orders, filters, before = [], [], []
    for order in permutations(range(len(NAMES))):
        active = 0
        for i in order:
            orders.append("".join(NAMES[j] for j in order))
            filters.append(i)
            before.append(active)
            active |= 1 << i
    filters, before = np.array(filters), np.array(before)
    return orders, filters, before, before | (1 << filters)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders, filters, before, after = _steps()
    masks = np.arange(1 << len(NAMES))
    for batch in batches:
        for part in batch.to_pylist():
            cells = np.zeros((len(masks), len(MEASURES)), dtype=np.int64)
            for cell in part["cells"]:
                cells[cell["mask"]] = [cell[m] for m in MEASURES]
            states = subset_states(cells)
            removed, good_lost, toxic_lost = (states[before] - states[after]).T
            failing = np.array([cells[masks & (1 << i) > 0, 0].sum() for i in range(len(NAMES))])
            alone = cells[1 << np.arange(len(NAMES)), 0]
            everywhere = np.array([removed[filters == i].sum() for i in range(len(NAMES))])
            yield pa.RecordBatch.from_pydict({
                "part": [part["part"]] * len(orders), "filter_order": orders,
                "step": pa.array(np.arange(len(orders)) % len(NAMES) + 1, pa.int32()), "kept": states[after, 0],
                "removed": removed, "redundant": failing[filters] - removed, "unique_fails": alone[filters],
                "good_lost": good_lost, "toxic_lost": toxic_lost, "shapley": everywhere[filters]})


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes, per part of the corpus, in all 120 orders of the five filters.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``.  A part is a source; a null source is the part ''.  A null text is empty.  A
    row without an id comes after all others, so it is a copy if any row with an id holds its text;
    rows that repeat an id and text are no copies of each other.  Of repeated labels the highest counts.

    One row per part, ``filter_order`` and ``step`` (its filter is that letter): documents ``kept``
    after the step, ``removed`` by it, ``redundant`` (fail it, but were removed earlier),
    ``unique_fails`` (fail nothing else), ``good_lost`` and ``toxic_lost`` (removed by it, by
    label), and ``shapley`` (removed by this filter, summed over all orders).  No documents, no rows.
    """
    cells = failure_cells(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return cells.mapInArrow(_report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts))


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit over all of ``documents`` and ``labels``."""
    return filter_audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS first_id
  FROM documents
), failures AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
         CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]+', '', 'g')) > 5 * length(text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN doc_id > first_id THEN 'E' ELSE '' END AS fails
  FROM texts LEFT JOIN labels USING (doc_id)
), cells AS (
  SELECT part, fails, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM failures GROUP BY ALL
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
  SELECT filter_order, step::INT AS step, substr(filter_order, step::INT, 1) AS filter,
         '[' || substr(filter_order, 1, step::INT) || ']' AS up_to, '[' || substr('-' || filter_order, 1, step::INT) || ']' AS before
  FROM orders, range(1, 6) r(step)
), counted AS (
  SELECT part, filter_order, step, filter,
         sum(CASE WHEN NOT regexp_matches(fails, up_to) THEN n ELSE 0 END)::BIGINT AS kept,
         sum(CASE WHEN contains(fails, filter) AND NOT regexp_matches(fails, before) THEN n ELSE 0 END)::BIGINT AS removed,
         sum(CASE WHEN contains(fails, filter) AND regexp_matches(fails, before) THEN n ELSE 0 END)::BIGINT AS redundant,
         sum(CASE WHEN fails = filter THEN n ELSE 0 END)::BIGINT AS unique_fails,
         sum(CASE WHEN contains(fails, filter) AND NOT regexp_matches(fails, before) THEN good ELSE 0 END)::BIGINT AS good_lost,
         sum(CASE WHEN contains(fails, filter) AND NOT regexp_matches(fails, before) THEN toxic ELSE 0 END)::BIGINT AS toxic_lost
  FROM cells, steps GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM counted
"""
