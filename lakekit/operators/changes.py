"""Versioned change tables on plain Parquet.

A change table holds the user's columns plus ``_version``, ``_commit_ts``,
``_operation`` (``INSERT``, ``UPDATE``, ``DELETE``, ``RESTORE``) and
``_deleted``; one row per key and version written.  The state at version v is,
per key, the row with the greatest ``_version <= v``, left out when deleted.

All per-key work is a hash aggregate with ``max_by`` (partial aggregation runs
map-side, so a key with many versions is not a straggler); comparing two states
takes one aggregate computing both at once, never a self-join.

``ChangeTable`` stores a table under a root folder as generations of Parquet
partitioned by ``_version``, plus a small state log naming the current
generation and the oldest version that can still be rebuilt.  Committing a
version overwrites only that version's partition, so a replayed commit is
harmless; a purge writes a new generation instead of rewriting files in place.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions import now_literal

META_COLUMNS = ["_version", "_commit_ts", "_operation", "_deleted"]
DEFAULT_KEYS = ("customer_id",)


def attribute_columns(ct: DataFrame, keys=DEFAULT_KEYS) -> list[str]:
    return [c for c in ct.columns if c not in META_COLUMNS and c not in keys]


def change_history(ct: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` newest versions, newest first, with commit time and row counts by operation."""
    op = F.col("_operation")
    return (
        ct.groupBy("_version")
        .agg(
            F.max("_commit_ts").alias("_commit_ts"),
            F.count(F.lit(1)).alias("num_rows"),
            F.count_if(op == "INSERT").alias("num_inserted"),
            F.count_if(op == "UPDATE").alias("num_updated"),
            F.count_if(op == "DELETE").alias("num_deleted"),
        )
        .orderBy(F.desc("_version"))
        .limit(limit)
    )


def _state_struct(attrs: list[str]) -> Column:
    return F.struct(*[F.col(a) for a in attrs], F.col("_deleted"))


def _latest_by(attrs: list[str], upto: Column) -> Column:
    """Per-key row (attributes and deleted flag) of the greatest version passing ``upto``."""
    return F.max_by(_state_struct(attrs), F.when(upto, F.col("_version")))


def state_as_of(ct: DataFrame, version: int, keys=DEFAULT_KEYS) -> DataFrame:
    """The table as it stood at ``version``: one row per live key with its attributes."""
    attrs = attribute_columns(ct, keys)
    s = (
        ct.where(F.col("_version") <= version)
        .groupBy(*keys)
        .agg(_latest_by(attrs, F.lit(True)).alias("_s"))
    )
    return s.where(~F.col("_s._deleted")).select(*keys, *[F.col("_s")[a].alias(a) for a in attrs])


def _same(attrs: list[str], a: str, b: str) -> Column:
    """Attributes of two state structs equal, NULL equal to NULL."""
    out = F.lit(True)
    for x in attrs:
        out = out & F.col(a)[x].eqNullSafe(F.col(b)[x])
    return out


def _two_states(ct: DataFrame, a_upto: Column, b_upto: Column, keys, attrs) -> DataFrame:
    s = ct.groupBy(*keys).agg(
        _latest_by(attrs, a_upto).alias("_a"),
        _latest_by(attrs, b_upto).alias("_b"),
    )

    def live(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(f"{c}._deleted")

    return s.withColumn("_in_a", live("_a")).withColumn("_in_b", live("_b"))


def version_changes(ct: DataFrame, a: int, b: int, keys=DEFAULT_KEYS) -> DataFrame:
    """Keys whose state differs between versions ``a`` and ``b``.

    ``change_type`` is ``insert`` (absent at a), ``delete`` (absent at b) or
    ``update`` (present at both, some attribute differs).  Attributes come from
    b, or from a for deletes.
    """
    attrs = attribute_columns(ct, keys)
    v = F.col("_version")
    s = _two_states(ct.where(v <= max(a, b)), v <= a, v <= b, keys, attrs)
    kind = (
        F.when(~F.col("_in_a") & F.col("_in_b"), "insert")
        .when(F.col("_in_a") & ~F.col("_in_b"), "delete")
        .when(F.col("_in_a") & F.col("_in_b") & ~_same(attrs, "_a", "_b"), "update")
    )
    src = F.when(F.col("change_type") == "delete", F.col("_a")).otherwise(F.col("_b"))
    return (
        s.withColumn("change_type", kind)
        .where(F.col("change_type").isNotNull())
        .select(*keys, *[src[x].alias(x) for x in attrs], "change_type")
    )


def restore_changes(ct: DataFrame, version: int, new_version: int, now=None, keys=DEFAULT_KEYS) -> DataFrame:
    """Rows of ``new_version`` that bring the current state back to the state at ``version``.

    A key live at ``version`` whose current state differs gets its old values
    (``RESTORE``); a key absent at ``version`` but live now is deleted.
    """
    attrs = attribute_columns(ct, keys)
    v = F.col("_version")
    s = _two_states(ct, v <= version, F.lit(True), keys, attrs)
    differs = (F.col("_in_a") != F.col("_in_b")) | (F.col("_in_a") & ~_same(attrs, "_a", "_b"))
    restore = F.col("_in_a")
    return s.where(differs).select(
        *keys,
        *[F.when(restore, F.col("_a")[x]).alias(x) for x in attrs],
        F.lit(new_version).cast("bigint").alias("_version"),
        now_literal(now).alias("_commit_ts"),
        F.when(restore, "RESTORE").otherwise("DELETE").alias("_operation"),
        (~restore).alias("_deleted"),
    )


def purge_cutoff(now, retention_hours: float) -> _dt.datetime:
    if now is None:
        now = _dt.datetime.now(_dt.timezone.utc)
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    return now - _dt.timedelta(hours=retention_hours)


def retained_rows(ct: DataFrame, now=None, retention_hours: float = 168, keys=DEFAULT_KEYS) -> DataFrame:
    """Rows kept by a purge: a row goes when its key's next version was committed before the cutoff.

    Commit times increase with the version, so a row is superseded before the
    cutoff exactly when a later version of its key committed before it: per key,
    every version older than the newest pre-cutoff version goes.  The current
    state never changes.
    """
    cutoff = F.lit(purge_cutoff(now, retention_hours)).cast("timestamp")
    newest_old = ct.groupBy(*keys).agg(
        F.max(F.when(F.col("_commit_ts") < cutoff, F.col("_version"))).alias("_keep_from")
    )
    return (
        ct.join(newest_old, list(keys), "left")
        .where(F.col("_keep_from").isNull() | (F.col("_version") >= F.col("_keep_from")))
        .select(*ct.columns)
    )


def oldest_complete_version(ct: DataFrame, now=None, retention_hours: float = 168, keys=DEFAULT_KEYS) -> DataFrame:
    """One row: the oldest version whose state can be rebuilt after ``retained_rows``."""
    cutoff = F.lit(purge_cutoff(now, retention_hours)).cast("timestamp")
    per_key = ct.groupBy(*keys).agg(
        F.min("_version").alias("_first"),
        F.max(F.when(F.col("_commit_ts") < cutoff, F.col("_version"))).alias("_keep_from"),
    )
    return per_key.agg(
        F.coalesce(
            F.max(F.when(F.col("_first") < F.col("_keep_from"), F.col("_keep_from"))),
            F.min("_first"),
        ).alias("oldest_complete_version")
    )


class ChangeTable:
    """A change table stored under ``root`` as Parquet generations partitioned by ``_version``."""

    def __init__(self, spark: SparkSession, root: str, keys=DEFAULT_KEYS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = tuple(keys)

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_state"

    def _generation_path(self, generation: int) -> str:
        return f"{self.root}/generation={generation:06d}"

    def _state(self):
        log = self.spark.read.parquet(self._log_path)
        return log.orderBy(F.desc("generation")).first()

    def _log(self, generation: int, oldest: int | None, schema_json: str) -> None:
        row = [(generation, oldest, schema_json)]
        self.spark.createDataFrame(
            row, "generation int, oldest_complete_version long, table_schema string"
        ).coalesce(1).write.mode("append").parquet(self._log_path)

    @classmethod
    def create(cls, spark: SparkSession, root: str, rows: DataFrame, keys=DEFAULT_KEYS) -> "ChangeTable":
        """Write ``rows`` as generation 1 of a new change table under ``root``."""
        t = cls(spark, root, keys)
        rows.hint("rebalance", "_version").write.partitionBy("_version").parquet(t._generation_path(1))
        t._log(1, None, rows.schema.json())
        return t

    @classmethod
    def ensure(cls, spark: SparkSession, root: str, schema, keys=DEFAULT_KEYS) -> "ChangeTable":
        """Open the change table under ``root``, creating an empty one with ``schema`` if missing."""
        t = cls(spark, root, keys)
        try:
            t._state()
            return t
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        return cls.create(spark, root, spark.createDataFrame([], schema), keys)

    def read(self) -> DataFrame:
        """All change rows, columns in stored order with ``_version`` among the metadata."""
        state = self._state()
        schema = T.StructType.fromJson(json.loads(state.table_schema))
        df = self.spark.read.schema(schema).parquet(self._generation_path(state.generation))
        user = [c for c in df.columns if c not in META_COLUMNS]
        return df.select(*user, *META_COLUMNS)

    @property
    def oldest_complete_version(self) -> int | None:
        return self._state().oldest_complete_version

    def latest_version(self) -> int | None:
        return self.read().agg(F.max("_version").alias("v")).first().v

    def commit(self, rows: DataFrame) -> None:
        """Write the versions present in ``rows``; rewriting a version replaces it (replay-safe)."""
        path = self._generation_path(self._state().generation)
        (
            rows.select(*self.read().columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_version")
            .parquet(path)
        )

    def restore(self, version: int, now=None) -> DataFrame:
        """Append a version that brings the table back to its state at ``version``.

        Refuses a version older than the oldest complete one.  Returns the rows of
        the new version.  Run it only while no stream commits to the table.
        """
        oldest = self.oldest_complete_version
        if oldest is not None and version < oldest:
            raise ValueError(f"version {version} is older than the oldest complete version {oldest}")
        current = self.read()
        new_version = (self.latest_version() or 0) + 1
        rows = restore_changes(current, version, new_version, now, self.keys)
        self.commit(rows)
        return self.read().where(F.col("_version") == new_version)

    def purge(self, now=None, retention_hours: float = 168) -> DataFrame:
        """Drop rows superseded before ``now - retention``; returns the remaining rows.

        The kept rows are written as a new generation and the oldest complete
        version is recorded, so later restores to lost versions are refused.
        """
        state = self._state()
        current = self.read()
        oldest = oldest_complete_version(current, now, retention_hours, self.keys).first().oldest_complete_version
        if state.oldest_complete_version is not None and oldest is not None:
            oldest = max(oldest, state.oldest_complete_version)
        kept = retained_rows(current, now, retention_hours, self.keys)
        nxt = state.generation + 1
        kept.hint("rebalance", "_version").write.partitionBy("_version").parquet(self._generation_path(nxt))
        self._log(nxt, oldest, state.table_schema)
        return self.read()
