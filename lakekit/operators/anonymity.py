"""Release of customer data in groups that hide single people (k-anonymity by recursive median cuts)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.operators.joins import broadcast_if_small
from lakekit.operators.lineage import _stored
from lakekit.session import shared_dir

# Different trait values that one task cuts up; above it, Spark cuts first.
TASK_CELLS = 100_000
NO_DATE = -(2**40)  # stands for NULL, below every date
GROUP_SCHEMA = "birth_from long, birth_to long, zip_from string, zip_to string, customer_count long, active_count long"


def _median_cut(values: np.ndarray, people: np.ndarray, k: int) -> np.ndarray | None:
    """Which rows lie below the most even cut between two values that leaves ``k`` people on each side."""
    order = np.argsort(values, kind="stable")
    ranked, below = values[order], np.cumsum(people[order])
    ends = np.flatnonzero(ranked[1:] != ranked[:-1])
    ends = ends[(below[ends] >= k) & (below[-1] - below[ends] >= k)]
    if not len(ends):
        return None
    return values <= ranked[ends[np.argmin(np.abs(2 * below[ends] - below[-1]))]]


def cut_up(cells: pd.DataFrame, k: int) -> pd.DataFrame:
    """Cut cells (``birth, zip_code, customers, active``) until no group can be cut again; the relatively wider trait goes first."""
    zips = sorted(set(cells["zip_code"].dropna()))
    rank = {z: i for i, z in enumerate(zips)}
    births, birth_rank = np.unique(cells["birth"].to_numpy(), return_inverse=True)
    traits = [birth_rank, np.array([-1 if pd.isna(z) else rank[z] for z in cells["zip_code"]])]
    spans = [max(1, np.ptp(t)) for t in traits]
    people, active = cells["customers"].to_numpy(), cells["active"].to_numpy()
    groups, waiting = [], [np.arange(len(cells))]
    while waiting:
        rows = waiting.pop()
        values = [t[rows] for t in traits]
        for i in sorted((0, 1), key=lambda i: -np.ptp(values[i]) / spans[i]):
            below = _median_cut(values[i], people[rows], k)
            if below is not None:
                waiting += [rows[below], rows[~below]]
                break
        else:
            birth, code = values
            groups.append((births[birth.min()], births[birth.max()], *[None if c < 0 else zips[c] for c in (code.min(), code.max())],
                           people[rows].sum(), active[rows].sum()))
    return pd.DataFrame(groups, columns=["birth_from", "birth_to", "zip_from", "zip_to", "customer_count", "active_count"])


def _halved(cells: DataFrame, k: int, task_cells: int) -> DataFrame:
    """Cut every ``part`` of more than ``task_cells`` cells near a median, until none is left that can be cut so."""
    while True:
        medians = cells.where(~F.col("whole")).groupBy("part").agg(
            F.count(F.lit(1)).alias("cells"), F.percentile_approx("birth", 0.5).alias("b"), F.percentile_approx("zip_start", 0.5).alias("z"),
        ).where(F.col("cells") > task_cells).drop("cells")
        medians = _stored(medians)
        if medians.isEmpty():
            return cells
        cuts = {"birth_to": F.col("birth") <= F.col("b"), "birth_before": F.col("birth") < F.col("b"),
                "zip_to": F.col("zip_start") <= F.col("z"), "zip_before": F.col("zip_start") < F.col("z")}
        sizes = cells.join(broadcast_if_small(medians), "part").groupBy("part", "b", "z").agg(
            F.sum("customers").alias("all"), *[F.coalesce(F.sum(F.when(cut, F.col("customers"))), F.lit(0)).alias(c) for c, cut in cuts.items()])
        smaller = F.greatest(*[F.struct(F.least(F.col(c), F.col("all") - F.col(c)).alias("people"), F.lit(c).alias("cut")) for c in cuts])
        chosen = sizes.select("part", "b", "z", smaller.alias("best")).select(
            "part", "b", "z", F.when(F.col("best.people") >= k, F.col("best.cut")).otherwise("none").alias("cut"))
        below = F.coalesce(*[F.when(F.col("cut") == c, cut) for c, cut in cuts.items()])
        cells = _stored(cells.join(broadcast_if_small(_stored(chosen)), "part", "left").select(
            F.when(below.isNull(), F.col("part")).otherwise(2 * F.col("part") + below.cast("int")).alias("part"),
            (F.col("whole") | F.coalesce(F.col("cut") == "none", F.lit(False))).alias("whole"),
            "birth", "zip_code", "zip_start", "customers", "active"))


def anonymous_groups(customers: DataFrame, k: int, task_cells: int = TASK_CELLS) -> DataFrame:
    """Groups of at least ``k`` customers with the bounds of their birth dates and postcodes, and nothing else about them.

    ``customers`` has ``date_of_birth``, ``zip_code`` (compared in binary order) and ``is_active``; NULL is a value below all others.
    A group holds exactly the customers within its bounds, and none could be cut at a value into two that both hold ``k``.
    Fewer than ``k`` customers give no rows.

    Customers are first counted by their two traits.  Large sets are cut by Spark near approximate medians, each cut checked
    with exact counts; what fits a task is finished there.
    """
    shared_dir(customers.sparkSession)
    first_bytes = F.rpad(F.hex(F.substring(F.encode("zip_code", "UTF-8"), 1, 7)), 14, "0")
    cells = customers.groupBy("date_of_birth", "zip_code").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("is_active")).alias("active")).select(
        F.lit(1).cast("long").alias("part"), F.lit(False).alias("whole"),
        F.coalesce(F.unix_date("date_of_birth").cast("long"), F.lit(NO_DATE)).alias("birth"), "zip_code",
        F.coalesce(F.conv(first_bytes, 16, 10).cast("long"), F.lit(-1)).alias("zip_start"), "customers", "active")
    cells = _halved(_stored(cells), k, task_cells)
    groups = cells.select("part", "birth", "zip_code", "customers", "active").groupBy("part").applyInPandas(
        lambda part: cut_up(part, k), GROUP_SCHEMA).where(F.col("customer_count") >= k)
    born = [F.when(F.col(c) != NO_DATE, F.date_from_unix_date(F.col(c).cast("int"))).alias(c) for c in ("birth_from", "birth_to")]
    return groups.select(*born, "zip_from", "zip_to", "customer_count", "active_count")
