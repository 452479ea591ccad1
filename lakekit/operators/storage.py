"""What table storage holds and how well its files are laid out, from file inventories.

* ``removable_files``: files that no table uses any more and whose retention has passed.
* ``stale_layouts``: clustering columns that no longer narrow the per-file ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakekit.functions import now_literal
from lakekit.operators.layout import _is_data_file

# A lookup that reads more than this share of a table's files is no longer narrowed: one fifth.
WIDE_SHARE = 5


def removable_files(stored: DataFrame, used: DataFrame, now=None, retention_hours: float = 168) -> DataFrame:
    """Stored files that may be deleted, with the reason; nothing is deleted here.

    ``stored`` lists the files in storage, ``used`` those that tables use (NULL
    ``removed_at``) or used.  A file is ``superseded`` when its table dropped it
    before the retention began and ``unused`` when no table ever held it and it is
    older than that: also files left behind by merges, compaction and clustering.
    Marker and hidden files (names starting '_' or '.') stay.
    """
    cutoff = now_literal(now) - F.make_dt_interval(secs=F.lit(retention_hours * 3600))
    known = used.select("file_path", "removed_at", F.lit(True).alias("known"))
    reason = F.when(F.col("known"), F.when(F.col("removed_at") < cutoff, "superseded")).when(
        F.col("modification_time") < cutoff, "unused"
    )
    return (
        stored.where(_is_data_file(F.col("file_path")))
        .join(known, "file_path", "left")
        .select("file_path", "table_name", reason.alias("reason"), "size_bytes")
        .where(F.col("reason").isNotNull())
    )


def stale_layouts(files: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per table and clustering column: the share of files that a lookup reads, and whether it went stale.

    A lookup reads the files whose range holds the value and those without a range.
    The share is the mean over lookups of each file's smallest value, once among
    the files clustered on the column and once among all files of the table.  The
    column is stale when the first is at most a fifth and the second is above.

    Files whose range holds a value are those that begin at or below it less those
    that end below it: running counts over the distinct bounds, never pairs of files.
    """
    current = files.where(F.col("removed_at").isNull()).select("file_path", "table_name", "clustered_by")
    columns = current.select("table_name", F.explode(F.array_compact("clustered_by")).alias("column_name")).distinct()
    low, high = F.col("min_value"), F.col("max_value")
    bounds = ranges.where(low <= high).select("file_path", "column_name", "min_value", "max_value")
    rows = current.join(columns, "table_name").join(bounds, ["file_path", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce(F.array_contains("clustered_by", F.col("column_name")), F.lit(False)).cast("bigint").alias("clustered"),
        "min_value",
        "max_value",
    )
    keys = ["table_name", "column_name"]
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")

    def bound(value, begins, ends) -> F.Column:
        return F.struct(
            value.alias("value"),
            begins.alias("begins"),
            ends.alias("ends"),
            (begins * F.col("clustered")).alias("clustered_begins"),
            (ends * F.col("clustered")).alias("clustered_ends"),
        )

    counts = ["begins", "ends", "clustered_begins", "clustered_ends"]
    by_value = (
        rows.where(low.isNotNull())
        .select(*keys, F.inline(F.array(bound(low, one, none), bound(high, none, one))))
        .groupBy(*keys, "value")
        .agg(*[F.sum(c).alias(c) for c in counts])
    )
    up_to = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def lookups(prefix: str) -> F.Column:
        begins, ends = F.col(f"{prefix}begins"), F.col(f"{prefix}ends")
        return begins * (F.sum(begins).over(up_to) - F.sum(ends).over(up_to) + ends)

    reads = (
        by_value.select(*keys, lookups("").alias("hits"), lookups("clustered_").alias("clustered_hits"))
        .groupBy(*keys)
        .agg(F.sum("hits").alias("hits"), F.sum("clustered_hits").alias("clustered_hits"))
    )
    sizes = rows.groupBy(*keys).agg(
        F.sum("clustered").alias("clustered_files"),
        F.count(F.lit(1)).alias("current_files"),
        F.sum(F.when(low.isNotNull(), F.col("clustered")).otherwise(0)).alias("clustered_ranged"),
        F.count("min_value").alias("ranged"),
    )

    def read(hits: str, ranged: str, total: str) -> F.Column:
        """Files read over all lookups, those without a range at every lookup."""
        return F.coalesce(F.col(hits), none) + F.col(ranged) * (F.col(total) - F.col(ranged))

    def share(files_read: str, ranged: str, total: str) -> F.Column:
        return F.when(F.col(ranged) > 0, F.col(files_read) / (F.col(ranged) * F.col(total)))

    # Compared as whole numbers, so a share of exactly one fifth is not rounded across the limit.
    narrow = F.col("clustered_read") * WIDE_SHARE <= F.col("clustered_ranged") * F.col("clustered_files")
    wide = F.col("all_read") * WIDE_SHARE > F.col("ranged") * F.col("current_files")
    return (
        sizes.join(reads, keys, "left")
        .withColumn("clustered_read", read("clustered_hits", "clustered_ranged", "clustered_files"))
        .withColumn("all_read", read("hits", "ranged", "current_files"))
        .select(
            *keys,
            "clustered_files",
            "current_files",
            share("clustered_read", "clustered_ranged", "clustered_files").alias("clustered_share"),
            share("all_read", "ranged", "current_files").alias("current_share"),
            ((F.col("clustered_ranged") > 0) & (F.col("ranged") > 0) & narrow & wide).alias("stale"),
        )
    )
