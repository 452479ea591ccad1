"""Search for the smallest sets of columns that identify a table's rows.

Two rows that agree in some columns show that no set within those columns is a key: every key holds a column in
which they differ.  The search proposes the smallest sets that tell apart all pairs seen so far, lets Spark look for
rows that a proposed set does not tell apart, and goes on until it finds none.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.session import scratch_dir

# Pairs of rows taken from each failed set at a time.  More of them mean fewer passes; the result is the same.
PAIRS = 20
ROW = "_row"


def smallest_covers(differences: Iterable[frozenset]) -> set[frozenset]:
    """The sets that share a column with each of ``differences`` and from which none can be taken away."""
    covers = {frozenset()}
    for difference in differences:
        kept = {c for c in covers if c & difference}
        grown = {c | {column} for c in covers - kept for column in difference}
        covers = kept | {g for g in grown if not any(k < g for k in kept | grown)}
    return covers


def _alike(rows: DataFrame, columns: list[str], sets: list[frozenset], exact: bool) -> DataFrame:
    """Per set (``place`` in ``sets``) and group of rows that it does not tell apart: the least and greatest row, ``a`` and ``b``.

    Unless ``exact``, rows are grouped by a hash of their values, which keeps wide texts out of the shuffle but may
    put rows together that differ.
    """
    ends = F.min(ROW).alias("a"), F.max(ROW).alias("b")
    if exact:
        parts = [rows.groupBy(*[f"`{c}`" for c in columns if c in s]).agg(F.struct(*ends).alias(ROW))
                 .select(F.lit(i).alias("place"), f"{ROW}.a", f"{ROW}.b") for i, s in enumerate(sets)]
        return reduce(DataFrame.unionByName, parts).where("a < b")
    # Hashes pass over NULLs, so a NULL gets a value of its own.
    hashes = {c: F.when(F.col(f"`{c}`").isNull(), F.lit(0)).otherwise(F.xxhash64(f"`{c}`")) for c in columns}
    hashed = rows.select(ROW, *[h.alias(f"h{i}") for i, h in enumerate(hashes.values())])
    checks = [F.struct(F.lit(i).alias("place"), F.xxhash64(*[f"h{k}" for k, c in enumerate(columns) if c in s]).alias("hash"))
              for i, s in enumerate(sets)]
    return hashed.select(ROW, F.inline(F.array(*checks))).groupBy("place", "hash").agg(*ends).where("a < b")


def _differences(rows: DataFrame, columns: list[str], sets: list[frozenset],
                 exact: bool = False) -> tuple[set[frozenset], set[frozenset]]:
    """Which of ``sets`` fail to tell all rows apart, and the columns in which some of those rows differ.

    All sets are checked in one pass.  A set for which only rows with equal hashes but different values are
    found is checked again by the values.
    """
    found = _alike(rows, columns, sets, exact).groupBy("place", F.col("a") % PAIRS).agg(
        F.min("a").alias("a"), F.min_by("b", "a").alias("b")).collect()
    if not found:
        return set(), set()
    pairs = rows.sparkSession.createDataFrame([(r.place, r.a, r.b) for r in found], "place int, a long, b long")
    wanted = rows.where(F.col(ROW).isin(sorted({n for r in found for n in (r.a, r.b)})))
    one = wanted.select(F.col(ROW).alias("a"), F.struct(*[f"`{c}`" for c in columns]).alias("one"))
    other = wanted.select(F.col(ROW).alias("b"), F.struct(*[f"`{c}`" for c in columns]).alias("other"))
    differ = F.array_compact(F.array(*[
        F.when(~F.col("one")[c].eqNullSafe(F.col("other")[c]), F.lit(c)) for c in columns]))
    seen = pairs.join(one, "a").join(other, "b").select("place", differ.alias("columns")).distinct().collect()
    failed = {sets[r.place] for r in seen if not sets[r.place] & set(r.columns)}
    differences = {frozenset(r.columns) for r in seen}
    unsure = [s for s in {sets[r.place] for r in seen} if s not in failed]
    if unsure:
        more_failed, more = _differences(rows, columns, unsure, exact=True)
        failed, differences = failed | more_failed, differences | more
    return failed, differences


def candidate_keys(table: DataFrame) -> list[list[str]]:
    """Every set of columns that is unique in ``table`` and has no smaller unique set within it, in schema order.

    Rows equal in all columns count as one.  NULL equals NULL, NaN equals NaN and 0.0 equals -0.0.  A table of one
    row gives each column alone, an empty one nothing.  The distinct rows are stored once; each pass
    is an aggregate that combines rows before the shuffle.
    """
    columns, spark = table.columns, table.sparkSession
    path = scratch_dir(spark, "candidate-keys") + "/rows"
    table.distinct().withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    if rows.isEmpty():
        return []
    # Single columns, and all columns but one: a column without which rows become alike is in every key.
    singles, alone = [frozenset([c]) for c in columns], len(columns) == 1
    _, differences = _differences(rows, columns, singles if alone else singles + [frozenset(columns) - s for s in singles])
    unique: set[frozenset] = set()
    while True:
        smallest = {d for d in differences if not any(e < d for e in differences)}
        keys = smallest_covers(sorted(smallest, key=lambda d: (len(d), sorted(d)))) if smallest else set(singles)
        unknown = sorted(keys - unique, key=sorted)
        if not unknown:
            return sorted([c for c in columns if c in key] for key in keys)
        failed, more = _differences(rows, columns, unknown)
        unique |= set(unknown) - failed
        differences = smallest | more
