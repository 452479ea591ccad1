import pytest

from lakekit.operators import lineage
from lakekit.plans import lineage_jobs as lj
from tests.compare import assert_same_rows

CASES = [
    (lj.lineage_edges_job, lj.LINEAGE_EDGES_SQL),
    (lj.lineage_upstream_job, lj.LINEAGE_UPSTREAM_SQL),
    (lj.lineage_downstream_job, lj.LINEAGE_DOWNSTREAM_SQL),
    (lj.lineage_table_job, lj.LINEAGE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lineage_jobs_match_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def _brute_force(edges, start, upstream):
    """Breadth-first search in plain Python, for comparison."""
    adj = {}
    for s, t in edges:
        a, b = (t, s) if upstream else (s, t)
        adj.setdefault(a, set()).add(b)
    seen, frontier, out, d = {start}, {start}, {}, 0
    while frontier:
        d += 1
        nxt = set()
        for n in frontier:
            for m in adj.get(n, ()):
                if m not in seen:
                    seen.add(m)
                    nxt.add(m)
                    out[m] = d
        frontier = nxt
    return out


def test_closure_with_cycles_diamonds_and_dirty_names(spark):
    flows = spark.createDataFrame(
        [
            (1, [" A ", "b", None], "C"),
            (2, ["c"], "d"),
            (3, ["d"], "a"),  # a cycle back to a
            (4, ["b"], "d"),  # a diamond: d is reached from b in 2 steps and via c in 2
            (5, None, "x"),
            (6, [], "y"),
            (7, ["d"], "d"),  # a self-edge
            (8, ["A", "B"], "c"),  # the same edges recorded again
        ],
        "flow_id long, sources array<string>, target string",
    )
    edges = lineage.lineage_edges(flows)
    rows = {(r.source_table, r.target_table): r.flow_label for r in edges.collect()}
    assert rows[("a", "c")] == "a + b → c" and ("d", "d") in rows and len(rows) == 6
    pairs = list(rows)
    starts = spark.createDataFrame([("a",), (" D",)], "start_table string")
    for direction in ("upstream", "downstream"):
        got = {(r.start_table, r.related_table): r.depth for r in lineage.lineage_closure(edges, starts, direction).collect()}
        want = {}
        for s in ("a", "d"):
            for t, d in _brute_force(pairs, s, direction == "upstream").items():
                want[(s, t)] = d
        assert got == want


def test_closure_without_edges(spark):
    edges = spark.createDataFrame([], "source_table string, target_table string")
    starts = spark.createDataFrame([("a",)], "start_table string")
    assert lineage.lineage_closure(edges, starts).count() == 0


def test_lineage_degree_matches_sql(spark, tables):
    assert_same_rows(lj.lineage_degree_job(spark, tables), tables, lj.LINEAGE_DEGREE_SQL)


def test_lineage_degree_counts_self_edges_both_ways(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("c", "c")], "source_table string, target_table string")
    got = {r.table_name: (r.direct_sources, r.direct_dependents) for r in lineage.lineage_degree(edges).collect()}
    assert got == {"a": (0, 2), "b": (1, 0), "c": (2, 1)}
