"""Operators that work on words, characters and token ids."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakekit.llm import bk_tree, components, decontamination, licences, mixing, quality, range_coder, simhash, token_counts, token_store
from lakekit.llm.pre_tokens import Encoder
from lakekit.llm.suffix_automaton import SuffixAutomaton
from lakekit.sources.tables import read_table
from tests.llm.rows import ODD, clashing, documents, prose


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.mark.parametrize("n,block", [(0, 16), (1, 16), (17, 16), (3000, 64), (9000, 4096)])
@pytest.mark.parametrize("kinds", [1, 2, 65536])
def test_range_coder_round_trips(n, block, kinds):
    ids = (np.random.default_rng(n).zipf(1.2, n) % kinds).astype(np.uint32)
    ids[n // 2:] = ids[: n - n // 2]  # a repeated half, so that every predictor is right at times
    data = range_coder.encode(ids, block)
    assert (range_coder.decode(data) == ids).all()
    if n > 3 * block:
        assert (range_coder.decode(data, slice(1, 3)) == ids[block: 3 * block]).all()


def test_sure_predictions_that_fail_are_coded():
    ids = np.tile(np.r_[np.zeros(300, dtype=np.uint32), np.arange(40, dtype=np.uint32)], 30)
    assert (range_coder.decode(range_coder.encode(ids, 5000)) == ids).all()


def test_segments_keep_their_format():
    """Token files written earlier stay readable: the same ids give the same coded blocks."""
    n = np.arange(20_000, dtype=np.uint32)
    assert zlib.crc32(range_coder.encode(n * n % 977 % (1 + n % 300))[-9000:]) == 3409231648


def test_damaged_blocks_are_noticed():
    data = bytearray(range_coder.encode(np.arange(5000, dtype=np.uint32) % 700))
    data[-2000] ^= 0xFF
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(bytes(data))


def test_encoder_equals_the_library(tokenizer):
    library = Tokenizer.from_file(tokenizer)
    texts = [t or "" for _, t, _ in ODD] + ["it's we'LL  \n\n go_to 12áb", "\r\n\t x"]
    texts += ["".join(f"a{chr(c)}1 {chr(c)}" for c in range(at, at + 64)) for at in range(0, 0x3000, 64)]
    ids, counts = Encoder(tokenizer, memory=50).encode(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_token_files_and_counts(spark, tokenizer):
    docs, library = clashing(documents(spark, ODD)), Tokenizer.from_file(tokenizer)
    expected = []
    for doc_id, text, _ in ODD:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len((text or "").encode()), len(ids), zlib.crc32(np.array([*ids, 0], dtype="<u4").tobytes())))
    key = lambda r: tuple(-1 if x is None else x for x in r)
    files = sorted(token_store.token_files(docs, tokenizer).collect(), key=lambda r: r.start)
    assert sorted(((r.doc_id, r.n_tokens - 1, r.ids_crc32) for r in files), key=key) == sorted(((a, c, d) for a, _, c, d in expected), key=key)
    assert [r.start for r in files] == [0, *itertools.accumulate(r.n_tokens for r in files)][:-1]
    assert [r.doc_id for r in files] == [None, 1, 2, 3, 4, 4, 5, 6, 7]
    counts = token_counts.token_counts(docs, tokenizer).collect()
    assert sorted(map(tuple, counts), key=key) == sorted((e[:3] for e in expected), key=key)


def test_token_files_keep_the_mixed_order(spark, tokenizer, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer))
    docs = documents(spark, [(i, prose(i, 20), "a" if i < 100 else "b") for i in range(120)])
    mixed = mixing.mixed_order(docs, block_tokens=500)
    expected = [r.doc_id for r in mixed.orderBy(*mixing.training_order()).collect()]
    files = corpus_pipeline.write_token_files(spark, mixed, "").orderBy("start").collect()
    assert [r.doc_id for r in files] == expected != sorted(expected) and len(expected) > 120


def test_bk_trees_find_exactly_the_near_pairs():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *[base ^ (np.uint64(1) << draw.integers(0, 64, 40, dtype=np.uint64)) for _ in range(6)]]))
    trees = np.sort(draw.integers(0, 3, len(prints)))
    found = {(int(a), int(b)) for pairs in bk_tree.Forest(trees, prints).links(2, visits=500) for a, b in zip(*pairs)}
    near = {(i, j) for i in range(len(prints)) for j in range(i) if trees[i] == trees[j] and bin(int(prints[i] ^ prints[j])).count("1") <= 2}
    assert found == near and near


def test_components_of_paths_stars_and_circles(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 90)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(10, 90)}, 1: 1, 2: 1, 3: 1}


def test_near_duplicates_match_brute_force(spark):
    rows = list(ODD)
    for group in range(12):
        words = prose(group, 400).split()
        for copy in range(6):  # each copy differs from the one before it in one word
            words[copy * 50] = f"w{copy}"
            rows.append((100 + group * 10 + copy, " ".join(words), "a"))
    found = simhash.near_duplicates(clashing(documents(spark, rows))).collect()
    prints = [simhash.fingerprint(t) for _, t, _ in rows]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min(label[j] for j in range(len(rows)) if bin(prints[i] ^ prints[j]).count("1") <= 2) for i in range(len(rows))]
    smallest = {at: min((rows[i][0] for i in range(len(rows)) if label[i] == at and rows[i][0] is not None), default=None) for at in set(label)}
    key = lambda r: str(r)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in found), key=key) == sorted(
        ((i, f"{p:016x}", smallest[at]) for (i, _, _), p, at in zip(rows, prints, label)), key=key)
    assert len(set(label)) < len(set(prints))  # some classes hold different fingerprints
    kept = simhash.drop_near_duplicates(clashing(documents(spark, rows)))
    assert kept.count() == len(set(label)) and kept.columns == clashing(documents(spark, rows)).columns


def test_edited_benchmark_passages_are_found(spark):
    draw = random.Random(2)
    items = [(i, prose(1000 + i, 40)) for i in range(20)] + [(20, None), (21, ""), (22, "too short")]
    rows, expected = list(ODD), set()
    for i in range(60):
        own, passage = prose(i, 200), list(items[i % 20][1])
        for _ in range(len(passage) // 20):
            passage[draw.randrange(len(passage))] = draw.choice(["", "z", "zz"])
        rows.append((100 + i, own[:500] + " " + "".join(passage).upper() + "\n" + own[500:] if i % 2 else own + " too short", "a"))
        expected |= {(100 + i, i % 20)} if i % 2 else set()
    docs, benchmark = clashing(documents(spark, rows)), spark.createDataFrame(items, "item_id long, text string")
    for block in (2_000_000, 1_500):
        found = decontamination.benchmark_passages(docs, benchmark, block_chars=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.count() == len(rows) - len({d for d, _ in expected}) and kept.columns == docs.columns
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_quotes_from_any_place_of_an_item_are_found(spark):
    draw, item = random.Random(5), prose(7, 60)[:300].strip()
    rows = []
    for start in range(len(item) - 79):
        quote = list(item[start: start + 80])
        rows.append((2 * start, f"{prose(100 + start, 30)} {''.join(quote)} {prose(500 + start, 30)}", "a"))
        for at in draw.sample(range(80), 8):
            quote[at] = "z"
        rows.append((2 * start + 1, f"{prose(100 + start, 30)} {''.join(quote)} {prose(500 + start, 30)}", "a"))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_passages(documents(spark, rows), benchmark).collect()}
    assert sorted(found) == [r[0] for r in rows]
    assert all(found[i].edits == 0 for i in found if i % 2 == 0) and all(found[i].edits <= 8 for i in found)


def test_short_items_are_found_as_they_are(spark):
    items = [(1, "What is the tallest hill in Peru?"), (2, "name the second moon of mars"), (3, "two plus two")]
    rows = [(1, f"{prose(1, 50)} what is  THE tallest hill in Peru? {prose(2, 50)}", "a"), (2, "What is the tallest hill in Peru", "a"),
            (3, "Name the second moon of Mars", "a"), (4, "rename the second moon of mars", "a"), (5, "name the second moon of marsh", "a"),
            (6, "(name the second moon of mars)", "a"), (7, "two plus two", "a")]
    docs, benchmark = documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert found == {(1, 1, 0), (3, 2, 0), (6, 2, 0)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark, least_chars=30).collect()} == {2, 3, 4, 5, 6, 7}
    assert decontamination.benchmark_passages(docs, benchmark, least_chars=8).where("item_id = 3").count() == 1


def _fewest_edits(passage, text):
    """Least edits between ``passage`` and any stretch of ``text``."""
    cost = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(cost[j - 1] + (a != b), cost[j] + 1, row[-1] + 1))
        cost = row
    return min(cost)


def test_passages_equal_a_full_alignment(spark):
    draw = random.Random(12)
    items = [(i, "".join(draw.choices("ab ", [3, 3, 1], k=draw.choice([45, 60, 79])))) for i in range(8)]
    rows = []
    for i in range(80):
        passage = list(draw.choice(items)[1])
        for _ in range(draw.randint(0, 14)):
            passage[draw.randrange(len(passage))] = draw.choice(["", "b", "ab", " "])
        rows.append((i, "".join(draw.choices("ab ", [3, 3, 1], k=40)) + "".join(passage) + "".join(draw.choices("ba ", k=40)), "a"))
    clean = {i: decontamination.normalised(t) for i, t in items}
    expected = {(d, i) for d, text, _ in rows for i, item in clean.items()
                if len(item) >= 40 and _fewest_edits(item, decontamination.normalised(text)) <= len(item) // 10}
    found = decontamination.benchmark_passages(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found if len(clean[r.item_id]) >= 40} == expected and len(expected) > 30


def test_contaminated_rows_are_dropped_whatever_their_ids(spark):
    item = prose(8, 40)
    rows = [(None, f"x {item}", "a"), (None, "clean", "a"), (1, f"y {item}", "a"), (1, "also clean", "a"), (2, None, "a")]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.drop_contaminated(documents(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, "clean"), (1, "also clean"), (2, None)} and len(kept) == 3


def test_suffix_automaton_gives_the_longest_known_runs():
    draw = random.Random(4)
    texts = [[draw.randrange(3) for _ in range(12)] for _ in range(5)]
    stream = [draw.choice([0, 1, 2, 2, None]) for _ in range(400)]
    automaton = SuffixAutomaton(texts)
    runs = {tuple(t[i:j]) for t in texts for i in range(12) for j in range(i + 1, 13)}
    for position, state, length in automaton.matches(stream):
        tail = tuple(stream[position - length + 1: position + 1])
        assert tail in runs and (length > position or (stream[position - length], *tail) not in runs)
        ends = {(n, j - 1) for n, t in enumerate(texts) for j in range(length, 13) if tuple(t[j - length: j]) == tail}
        assert set(automaton.ends[state]) == ends


def test_licence_phrases_and_notices(spark):
    notice = licences.NOTICES["bsd"][0]
    rows = ODD + [(20, "x The MIT-License, or CC BY CC  by", "a"), (21, f"intro {notice.replace('binary', 'any')} end", "a"), (22, "apache é license", "a")]
    found = {r.doc_id: r for r in licences.licence_labels(clashing(documents(spark, rows))).collect()}
    assert tuple(found[20])[1:7] == (9, 3, 2, 7, "cc-by,mit", "cc-by,mit")
    assert (found[21].n_base, found[21].labels) == (0, "bsd") and 0.8 <= found[21].score < 1
    assert tuple(found[22])[1:] == (3, 0, None, None, "", "", 0.0)
    assert (found[1].n_words, found[1].score) == (0, 0.0)


def test_quality_is_right_on_held_out_documents(spark, tables):
    scores = quality.quality_scores_job(spark, tables)
    labels = read_table(spark, tables, "labels")
    held = scores.where("held_out").join(labels, "doc_id").collect()
    assert len(held) > 50 and sum(r.predicted == r.quality for r in held) / len(held) > 0.95


def test_quality_without_usable_labels(spark):
    docs = clashing(documents(spark, ODD))
    labels = spark.createDataFrame([(4, None), (None, 1), (5, 1)], "doc_id long, quality int")
    assert quality.keep_good(docs, labels).count() == len(ODD)


def test_empty_tables(spark, tokenizer):
    docs = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (simhash.near_duplicates(docs), simhash.drop_near_duplicates(docs), licences.licence_labels(docs),
                  token_counts.token_counts(docs, tokenizer), token_store.token_files(docs, tokenizer),
                  decontamination.benchmark_passages(docs, benchmark),
                  quality.keep_good(docs, spark.createDataFrame([], "doc_id long, quality int"))):
        assert found.count() == 0
