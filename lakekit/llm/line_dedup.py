"""Removal of lines that many documents share, with levelled sorted runs of line hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.storage import stored
from lakekit.sources.tables import read_table

WHITE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ["key_a", "key_b"]


class LineRuns:
    """Line keys already seen and the document that owns each, as sorted tables in levels.

    ``add`` keeps only keys that no run holds, so every key is in exactly one run.  When
    a level has ``fanout`` runs they are merged into one sorted run of the next level;
    a key is thus rewritten once per level, a logarithm of the number of batches.
    """

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        if not runs:
            return None
        out = runs[0]
        for run in runs[1:]:
            out = out.unionAll(run)
        return out

    def add(self, owners: DataFrame) -> None:
        """Add the keys of a batch (``key_a``, ``key_b``, ``owner``, one row per key) that are new."""
        for level in self.levels:
            for run in level:
                owners = owners.join(run.hint("merge"), KEY, "left_anti")
        self._put(owners, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        run = stored(run.repartitionByRange(*KEY).sortWithinPartitions(*KEY), f"line-run-{level}")
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged, *rest = self.levels[level]
            for run in rest:
                merged = merged.unionAll(run)
            self.levels[level] = []
            self._put(merged, level + 1)


def shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """Drop each line that at least ``min_docs`` documents hold, except in the largest ``doc_id``.

    Lines are compared without ASCII white space at their ends and with A-Z in lower
    case; shorter lines than ``min_chars`` characters always stay.  Documents come in
    ``batches`` ranges of ``doc_id``, largest first, so the first document to bring a
    line is the one that keeps it.

    Returns one row per input row: ``doc_id``, ``text`` (what remains, joined by
    newlines), ``n_lines`` (before) and ``n_dropped``.  A null or empty text is one empty
    line.  Rows that repeat an id count as one document.  Rows without an id keep all lines.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    line = F.translate(F.btrim(F.col("line"), F.lit(WHITE)), UPPER, UPPER.lower())
    lines = (texts.where(F.col("doc_id").isNotNull())
             .select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("position", "line"))
             .where(F.length("line") >= min_chars)
             .select("doc_id", "text_hash", "position", line.alias("line"))
             .where(F.length("line") >= min_chars)
             .select("doc_id", "text_hash", "position", F.xxhash64("line").alias(KEY[0]),
                     F.xxhash64(F.lit(1), "line").alias(KEY[1])))
    lines = stored(lines, "line-keys")

    common = (lines.select("doc_id", *KEY).distinct().groupBy(*KEY).count()
              .where(F.col("count") >= min_docs).select(*KEY))
    shared = stored(lines.join(common, KEY), "shared-lines")

    runs = LineRuns()
    edges = shared.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(edges)), None]
    for low, high in reversed(list(zip(edges, edges[1:]))):
        batch = shared
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        runs.add(batch.groupBy(*KEY).agg(F.max("doc_id").alias("owner")))

    dropped = (shared.join(runs.all(), KEY).where(F.col("doc_id") < F.col("owner"))
               .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("position")).alias("dropped")))
    # inline() stands between the split and its uses, so that a text is split once, not once per use.
    rows = texts.join(dropped, ["doc_id", "text_hash"], "left").select(
        "doc_id", F.inline(F.array(F.struct(
            F.split("text", "\n").alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")))))
    rows = rows.select("doc_id", F.size("lines").alias("n_lines"), F.size("dropped").alias("n_dropped"), "lines",
                       F.concat(F.array(F.lit(-1)), "dropped", F.array(F.size("lines"))).alias("edges"))
    between = F.transform(F.sequence(F.lit(1), F.size("edges") - 1), lambda i: F.slice(
        F.col("lines"), F.get("edges", i - 1) + 2, F.get("edges", i) - F.get("edges", i - 1) - 1))
    kept = F.when(F.col("n_dropped") == 0, F.col("lines")).otherwise(F.flatten(between))
    return rows.select("doc_id", F.array_join(kept, "\n").alias("text"), F.col("n_lines").cast("long").alias("n_lines"),
                       F.col("n_dropped").cast("long").alias("n_dropped"))


def shared_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped per document and a digest of what remains, over all of ``documents``."""
    return shared_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, row_no, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS position
  FROM (SELECT doc_id, coalesce(text, '') AS text, row_number() OVER () AS row_no FROM documents)
), keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), owners AS (
  SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
  SELECT k.*, coalesce(k.doc_id < o.owner, false) AS dropped FROM keyed k LEFT JOIN owners o USING (key)
)
SELECT any_value(doc_id) AS doc_id, count(*) AS n_lines, count_if(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY row_no
"""
