"""The filter audit and the clustering of embeddings."""

import hashlib
import math
import random
from itertools import permutations

import numpy as np
import pytest

from lakekit.llm import clustering, filter_audit
from lakekit.llm.simplex import Simplex, nearest, squared_distances
from tests.compare import assert_same_rows
from tests.llm.rows import ODD, clashing, documents, prose

LABELS = "doc_id long, quality int, toxic int"


def fails(text, copy):
    words = [w for w in text.replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    return {f for f, failing in zip("ABCDE", [
        len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        any(c in "#$%&*|" for c in text), copy]) if failing}


def audited(rows, labels):
    """The audit by applying each order of filters to the list of documents."""
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    docs = [(source or "", fails(text or "", (text or "") in first and (doc_id is None or doc_id > first[text or ""])),
             labels.get(doc_id, (0, 0))) for doc_id, text, source in rows]
    out = {}
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                of_part = [d for d in docs if d[0] == part]
                out[part, order, step] = [len(left), len(removed), sum(f in d[1] for d in of_part) - len(removed),
                                          sum(d[1] == {f} for d in of_part), sum(d[2][0] == 1 for d in removed), sum(d[2][1] == 1 for d in removed)]
    for part, order, step in list(out):
        f = order[step - 1]
        out[part, order, step].append(sum(v[1] for (p, o, s), v in out.items() if p == part and o[s - 1] == f))
    return out


def test_audit_equals_applying_the_filters_in_every_order(spark):
    draw = random.Random(5)
    rows = ODD + [(100 + i, draw.choice([prose(i % 9, 60), prose(i, 30), "Same words " * 30, prose(i, 55).upper(), prose(i, 60) + " #|"]),
                   draw.choice(["a", None])) for i in range(60)]
    labels = {i: (draw.choice([0, 1]), draw.choice([0, 1, None])) for i in range(3, 140, 2)}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(3, 0, None), (None, 1, 1)], LABELS)
    found = filter_audit.filter_audit(clashing(documents(spark, rows)), marks).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == audited(rows, labels)
    assert len(found) == 600 * 4


@pytest.mark.parametrize("table", ["small_tables", "odd_tables"])
def test_audit_matches_reference_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert_same_rows(filter_audit.filter_audit_job(spark, folder), folder, filter_audit.FILTER_AUDIT_SQL)


def clustered(rows, k, rounds, dims):
    """Clusters by comparing every vector with every centroid, in Python's integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) and abs(x) < 1000 for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        at = assign()
        for n in range(len(centres)):
            held = [v for (_, v), (_, m) in zip(kept, at) if m == n]
            if held:
                centres[n] = [sum(x) // len(held) for x in zip(*held)]
    at = assign()
    total = sum(d for d, _ in at)
    return sorted(((i, n, d, sum(e for e, m in at if m == n), total, hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest())
                   for (i, _), (d, n) in zip(kept, at)), key=str)


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS vector", "'x' AS cluster", "'x' AS apex")


def test_clusters_equal_a_full_comparison(spark):
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(7)]
    rows = [(i, [x + draw.gauss(0, 0.3) for x in draw.choice(centres)]) for i in range(400)]
    rows += [(1, rows[1][1]), (1, rows[1][1]), (None, rows[2][1]), (500, None), (501, []), (502, [1.0] * 5), (503, [1.0] * 5 + [None]),
             (504, [1.0] * 5 + [math.nan]), (505, [math.inf] + [1.0] * 5), (506, [1e300] * 6), (507, [-900.0] * 6), (508, [0.0] * 6)]
    found = clustering.centroid_clusters(embeddings(spark, rows), k=9, rounds=3, dims=6, pivots=4)
    assert sorted((tuple(r) for r in found.collect()), key=str) == clustered(rows, 9, 3, 6)


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.5])], [(i, [0.25, 1.0]) for i in range(5)]])
def test_few_or_equal_vectors(spark, rows):
    found = clustering.centroid_clusters(embeddings(spark, rows), k=3, dims=2)
    assert sorted((tuple(r) for r in found.collect()), key=str) == clustered(rows, 3, 3, 2)


def test_simplex_bounds_spare_comparisons_and_lose_no_nearest_centre():
    draw = np.random.default_rng(1)
    middles = draw.integers(-50, 50, (40, 6)) @ draw.integers(-50, 50, (6, 32))
    rows = middles[draw.integers(0, 40, 3000)] + draw.integers(-300, 300, (3000, 32))
    base = Simplex(middles, 8)
    cluster, distance = nearest(rows, base.apexes(rows), middles, base.apexes(middles), cells=10_000)
    full = squared_distances(rows, middles)
    assert bool((cluster == full.argmin(axis=1)).all()) and bool((distance == full.min(axis=1)).all())
    a, b = base.apexes(rows)[:, None], base.apexes(middles)[None]
    feet = ((a[..., :-1] - b[..., :-1]) ** 2).sum(axis=2)
    low, high = feet + (a[..., -1] - b[..., -1]) ** 2, feet + (a[..., -1] + b[..., -1]) ** 2
    bounds_hold = bool((low <= full * (1 + 1e-9) + 1).all()) and bool((high >= full * (1 - 1e-9) - 1).all())
    compared = float((low <= high.min(axis=1, keepdims=True)).mean())
    assert bounds_hold and compared < 0.1
