"""Exact de-duplication, line de-duplication, sharding and mixing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakekit.llm import exact_dedup, line_dedup, mixing, sharding
from tests.compare import assert_same_rows
from tests.llm.rows import ODD, clashing, documents, prose

JOBS = [(exact_dedup.exact_duplicates_job, exact_dedup.EXACT_DUPLICATES_SQL), (line_dedup.shared_lines_job, line_dedup.SHARED_LINES_SQL)]


@pytest.mark.parametrize("table", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("job,sql", JOBS)
def test_jobs_match_reference_sql(spark, request, table, job, sql):
    folder = request.getfixturevalue(table)
    assert_same_rows(job(spark, folder), folder, sql)


def test_copies_keep_the_longest_text_then_the_smallest_id(spark):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(clashing(documents(spark, ODD))).collect()}
    assert {(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)} <= rows
    assert {(4, 5, 3, False), (5, 5, 3, True), (None, None, 1, True)} <= rows


def test_a_group_with_most_rows_is_put_together_again(spark):
    docs = documents(spark, [(i, "same  text" if i % 3 else f"text {i}", "a") for i in range(600)])
    found = exact_dedup.exact_duplicates(docs).collect()
    assert {(r.keep_id, r.group_size) for r in found if r.doc_id % 3} == {(1, 400)}
    assert [r.doc_id for r in found if r.kept and r.doc_id % 3] == [1]


def test_shared_lines_stay_in_the_largest_id_only(spark):
    shared = "A line that many documents share"
    rows = [(i, f"own {i}\n  {shared.upper() if i % 2 else shared}\t\nshort", "a") for i in range(5)]
    rows += [(9, None, "a"), (8, shared + "\n" + shared, "a"), (None, shared, "a"), (10, "only two hold this long line", "a"), (11, "only two hold this long line", "a")]
    found = {r.doc_id: r for r in line_dedup.shared_lines(clashing(documents(spark, rows))).collect()}
    assert [found[i].n_dropped for i in (0, 1, 2, 3, 4, 8)] == [1, 1, 1, 1, 1, 0]
    assert found[0].text == "own 0\nshort" and found[8].n_lines == 2
    assert (found[9].text, found[9].n_lines, found[None].n_dropped, found[10].n_dropped) == ("", 1, 0, 0)


def test_line_runs_hold_each_key_once_and_are_compacted(spark):
    runs = line_dedup.LineRuns(fanout=2)
    for batch in range(5):
        runs.add(spark.range(batch * 5, batch * 5 + 10).select(F.col("id").alias("key_a"), F.lit(0).cast("long").alias("key_b"), F.lit(batch).alias("owner")))
    held = runs.all().collect()
    assert sorted(r.key_a for r in held) == list(range(30))
    assert {r.key_a: r.owner for r in held}[7] == 0
    assert all(len(level) < 2 for level in runs.levels)


def test_shards_are_balanced_and_gapless(spark):
    docs = documents(spark, ODD + [(i, prose(i, 30), "a") for i in range(100, 1100)])
    found = sharding.shard_documents(clashing(docs), shards=5, slots=512).collect()
    assert len(found) == docs.count()
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += r["size"]
    rest = [s for s in sizes.values()]
    assert len(rest) == 5 and sorted(rest)[3] - min(rest) < 0.05 * min(rest)  # one shard holds the very long text
    for shard in range(5):
        places = sorted(r["position"] for r in found if r["shard"] == shard)
        assert places == list(range(len(places)))


def test_rebalancing_moves_few_slots(spark):
    sizes = [10 + i % 7 for i in range(1000)]
    before = sharding.assign_slots(sizes, 10)
    after = sharding.assign_slots(sizes, 11, before)
    loads = [sum(s for s, at in zip(sizes, after) if at == shard) for shard in range(11)]
    assert max(loads) - min(loads) <= 32
    assert sum(a != b for a, b in zip(before, after)) < 130


def test_mixing_uses_every_document_within_the_limit(spark):
    docs = documents(spark, [(i, prose(i, 20), "big" if i < 800 else f"s{i % 4}" if i < 1000 else None) for i in range(1100)])
    found = mixing.mixed_order(clashing(docs), repetition_limit=2.0, block_tokens=3000)
    uses = {r.source: (r.docs, r.uses) for r in found.groupBy("source").agg(F.countDistinct("doc_id").alias("docs"), F.count("*").alias("uses")).collect()}
    assert uses["big"] == (800, 800)
    assert {s: d for s, (d, _) in uses.items()} == {"big": 800, "s0": 50, "s1": 50, "s2": 50, "s3": 50, None: 100}
    assert all(95 <= uses[f"s{i}"][1] <= 105 for i in range(4))
    shares = [r.share for r in found.groupBy("mix_block").agg(F.avg((F.col("source") == "big").cast("int")).alias("share")).collect()]
    assert len(shares) > 5 and max(shares) - min(shares) < 0.3
    assert mixing.mix(clashing(docs)).columns == clashing(docs).columns


def test_mixing_weighs_tokens_in_every_script(spark):
    rows = [(i, "word " * 20 if i % 2 else "文" * 20, "latin" if i % 2 else "han") for i in range(400)]
    docs = documents(spark, rows)
    counts = {r.source: r["count"] for r in mixing.mixed_order(docs).groupBy("source").count().collect()}
    assert counts == {"latin": 200, "han": 200}
    given = docs.withColumn("n", F.when(F.col("source") == "han", 30).otherwise(10))
    uses = {r.source: r["count"] for r in mixing.mixed_order(given, tokens=F.col("n"), entropy=1.0).groupBy("source").count().collect()}
    assert uses["han"] == 200 and 570 <= uses["latin"] <= 630


def test_mixing_reaches_an_entropy_and_a_budget(spark):
    docs = documents(spark, [(i, prose(i, 20), "big" if i < 900 else "small") for i in range(1000)])
    found = mixing.mixed_order(docs, entropy=0.999, budget=10_000)
    uses = {r.source: r["count"] for r in found.groupBy("source").count().collect()}
    assert abs(sum(uses.values()) * 20 - 10_000) < 600 and 0.8 < uses["big"] / uses["small"] < 1.2


def test_empty_tables(spark):
    docs = documents(spark, [])
    for run in (exact_dedup.exact_duplicates, line_dedup.shared_lines, sharding.shard_documents, mixing.mixed_order):
        assert run(docs).count() == 0
