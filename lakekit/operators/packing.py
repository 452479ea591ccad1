"""Which small files to merge into one file near the target size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts in which a table partition's files are packed at first, so that one partition with very many files is many tasks' work.
SPREAD = 16
PLACE = ["table_name", "partition"]


def compaction_candidates(listing: DataFrame, table_files: DataFrame, target_bytes: int) -> DataFrame:
    """Files of ``listing`` that a table uses now and that are below the target size."""
    used = table_files.where(F.col("removed_at").isNull()).select("file_path")
    return listing.where(F.col("size_bytes") < target_bytes).join(used, "file_path", "left_semi").select(
        "file_path", *PLACE, "size_bytes")


def _joined(target_bytes: int) -> Column:
    """Join the listed ``bundles``, none above half the target, until each group is above it; one may stay below."""
    start = F.expr("struct(0L AS bytes, CAST(NULL AS string) AS name, CAST(array() AS array<struct<bundle: string, joined: string>>) AS done)")

    def add(group: Column, bundle: Column) -> Column:
        new = group["name"].isNull() | (2 * group["bytes"] > target_bytes)
        name = F.when(new, bundle["bundle"]).otherwise(group["name"])
        return F.struct((F.when(new, 0).otherwise(group["bytes"]) + bundle["bytes"]).alias("bytes"), name.alias("name"),
                        F.array_append(group["done"], F.struct(bundle["bundle"].alias("bundle"), name.alias("joined"))).alias("done"))

    return F.aggregate("bundles", start, add, lambda group: group["done"])


def compaction_groups(files: DataFrame, target_bytes: int) -> DataFrame:
    """Put the small files of each table partition into groups, each to be merged into one file.

    A group never exceeds ``target_bytes``, and at most one group of a partition fills half of it or less.
    Files of like size (within a factor of two) are counted off in the number that must fill more than half the target and
    cannot exceed it.  What is left over, a few bundles per partition, is joined until each group is more than half full.
    ``files`` has ``file_path`` (unique), ``table_name``, ``partition`` (NULL is one partition) and ``size_bytes`` (below the target).

    Returns the files with ``group_id``, the path of one file of the group.  A group of one file needs no rewriting.
    """
    # The greatest power of two of such files that fits the target; NULL for empty files, which never fill one.
    needed = F.expr(f"CASE WHEN size_bytes > 0 THEN shiftleft(1L, length(bin({int(target_bytes)} div size_bytes)) - 1) END")
    alike = [*PLACE, "part", "needed"]
    numbered = files.select("file_path", *PLACE, "size_bytes", F.pmod(F.xxhash64("file_path"), F.lit(SPREAD)).alias("part"),
                            needed.alias("needed")).withColumn(
        "turn", F.row_number().over(Window.partitionBy(*alike).orderBy("file_path")) - 1).withColumn(
        "turn", F.coalesce(F.expr("turn div needed"), F.lit(0)))
    bundle = Window.partitionBy(*alike, "turn")
    bundled = numbered.select("file_path", *PLACE, "size_bytes", F.min("file_path").over(bundle).alias("bundle"),
                              F.sum("size_bytes").over(bundle).alias("bytes"))
    rest = bundled.where((F.col("file_path") == F.col("bundle")) & (2 * F.col("bytes") <= target_bytes)).select(
        *PLACE, "bundle", "bytes")
    joined = rest.groupBy(*PLACE).agg(F.sort_array(F.collect_list(F.struct("bundle", "bytes"))).alias("bundles")).select(
        F.inline(_joined(target_bytes)))
    return bundled.join(joined, "bundle", "left").select(
        "file_path", *PLACE, "size_bytes", F.coalesce("joined", "bundle").alias("group_id"))
