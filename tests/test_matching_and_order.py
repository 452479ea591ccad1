"""Matching of customers, load order, compaction groups and running statistics."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lakekit.operators import graph, load_order, matching, packing, running_statistics
from lakekit.plans import layout_jobs, lineage_jobs, storage_jobs
from lakekit.sources.tables import read_table
from tests.compare import assert_same_rows


def joined(nodes, links):
    """The smallest node each node is linked to, by merging sets."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def one_apart(a, b):
    if a == b:
        return True
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or (len(a) == len(b) and a[i + 1:] == b[i + 1:])


def test_customer_matches_equal_comparing_all_pairs(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["Ann", "Anne", "Zoë", "Zo", "", None, "An n"]), "".join(draw.choices("abé", k=draw.randint(0, 5))) or None,
             draw.choice(["1990-01-01", "1990-01-02", None])) for i in range(400)]
    records = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, date_of_birth string")
    known = [(i, f"{a} {b}", d) for i, a, b, d in rows if None not in (a, b, d)]
    links = [(i, j) for i, a, d in known for j, b, e in known if i < j and d == e and one_apart(a, b)]
    person = joined([r[0] for r in rows], links)
    sizes = list(person.values())
    found = {r.customer_id: (r.person_id, r.record_count) for r in matching.customer_matches(records).collect()}
    assert found == {i: (p, sizes.count(p)) for i, p in person.items()}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (300, 300)]
    found = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(101)}, 200: 200, 201: 200, 300: 300}


@pytest.mark.parametrize("table", ["small_tables", "odd_tables"])
def test_refresh_order_matches_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert_same_rows(lineage_jobs.refresh_order_job(spark, folder), folder, lineage_jobs.REFRESH_ORDER_SQL)


def test_refresh_order_of_cycles_and_tables_without_sources(spark):
    flows = [(1, ["a"], "b"), (2, [" B", None], "c"), (3, ["c"], "b"), (4, ["c", "x"], "d"), (5, None, "x"), (6, ["d"], "d"), (7, [], "y"), (7, ["a"], "b")]
    rows = load_order.refresh_order(spark.createDataFrame(flows, "flow_id long, sources array<string>, target string")).collect()
    assert {r.table_name: (r.load_group, r.level) for r in rows} == {
        "a": ("a", 0), "b": ("b", 1), "c": ("b", 1), "d": ("d", 2), "x": ("x", 0), "y": ("y", 0)}
    assert load_order.refresh_order(spark.createDataFrame([], "flow_id long, sources array<string>, target string")).count() == 0


def assert_packed(groups, target):
    """Groups stay in their partition and within the target, and at most one of a partition is at most half full."""
    sizes = {}
    for r in groups:
        sizes.setdefault(r.group_id, {}).setdefault((r.table_name, r.partition), []).append(r.size_bytes)
    assert all(len(places) == 1 for places in sizes.values())
    low = {}
    for places in sizes.values():
        (place, held), = places.items()
        assert sum(held) <= target
        low[place] = low.get(place, 0) + (2 * sum(held) <= target)
    assert max(low.values()) <= 1


def test_small_files_are_packed_within_the_target(spark):
    draw = random.Random(6)
    files = [(f"f{i}", draw.choice(["a", "b"]), draw.choice(["d=1", None]), draw.choice([0, 1, 50, 51, 99, draw.randint(1, 99), draw.randint(1, 5)]))
             for i in range(3000)]
    groups = packing.compaction_groups(spark.createDataFrame(files, "file_path string, table_name string, partition string, size_bytes long"), 100).collect()
    assert sorted(r.file_path for r in groups) == sorted(f[0] for f in files)
    assert_packed(groups, 100)


def test_compaction_takes_small_files_in_use_only(spark, tables):
    found = storage_jobs.compaction_groups_job(spark, tables)
    assert_packed(found.collect(), 128 * 1024 * 1024)
    used = read_table(spark, tables, "table_files").where("removed_at IS NULL")
    small = read_table(spark, tables, "storage_files").where(F.col("size_bytes") < 128 * 1024 * 1024).join(used, "file_path", "left_semi")
    columns = ["file_path", "table_name", "partition", "size_bytes"]
    assert found.select(columns).exceptAll(small.select(columns)).count() == 0 and found.count() == small.count()


def test_running_statistics_continue_and_replays_count_once(spark, workdir):
    nan = float("nan")
    first = [("1", i % 700, float(i), None) for i in range(3000)] + [("2", None, None, None)]
    later = [("3", -5, nan, "x"), ("3", 7, -2.5, "x")]
    schema = "batch string, id long, amount double, note string"
    for rows in (first, later, later, first):
        running_statistics.add_batches(spark.createDataFrame(rows, schema), "batch", workdir + "/state")
    found = {(r.through_batch, r.column_name): r for r in running_statistics.running_statistics(spark, workdir + "/state").collect()}
    assert len(found) == 9
    ids, amount, note = (found["3", c] for c in ("id", "amount", "note"))
    assert (ids.row_count, ids.null_count, ids.min_value, ids.max_value) == (3003, 1, -5.0, 699.0)
    assert abs(ids.approx_distinct - 701) < 20 and abs(amount.approx_median - 1500) < 150
    assert math.isnan(amount.max_value) and amount.min_value == -2.5
    assert (note.null_count, note.approx_distinct, note.approx_median) == (3001, 1.0, None)
    assert (found["2", "note"].approx_distinct, found["2", "note"].min_value, found["1", "id"].row_count) == (0.0, None, 3000)


def test_monthly_statistics_are_near_the_exact_ones(spark, small_tables):
    rows = read_table(spark, small_tables, "transactions")
    found = {r.column_name: r for r in layout_jobs.incremental_statistics_job(spark, small_tables).orderBy("through_month").collect()}
    for name in rows.columns:
        exact = rows.agg(F.count("*").alias("rows"), F.count(name).alias("held"), F.count_distinct(name).alias("distinct")).first()
        assert (found[name].row_count, found[name].row_count - found[name].null_count) == (exact.rows, exact.held)
        assert abs(found[name].approx_distinct - exact.distinct) <= 0.05 * exact.distinct
    middle, held = found["amount"].approx_median, rows.where("amount IS NOT NULL")
    assert max(held.where(F.col("amount") < middle).count(), held.where(F.col("amount") > middle).count()) <= 0.55 * held.count()
