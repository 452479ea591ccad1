"""Removal of repeated passages."""

import random

import numpy as np
import pytest

from lakekit.llm.passage_dedup import least_in_runs, reference_blocks, repeated_passages, run_hashes, word_hashes
from tests.llm.rows import ODD, clashing, documents, prose


def expected(rows, window):
    """Every window of every text, counted."""
    texts = [(text or "").encode().split() for _, text, _ in rows]
    seen = {}
    for words in texts:
        for i in range(len(words) - window + 1):
            run = tuple(words[i: i + window])
            seen[run] = seen.get(run, 0) + 1
    out = []
    for (doc_id, *_), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i: i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((doc_id, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return sorted(out, key=str)


def found(docs, window):
    return sorted((tuple(r) for r in repeated_passages(docs, window).collect()), key=str)


@pytest.mark.parametrize("window", [7, 8])
def test_removed_words_equal_a_count_of_all_windows(spark, window):
    draw = random.Random(window)
    passages = [prose(i, 25).split() for i in range(12)]
    rows = list(ODD)
    for i in range(300):
        words = []
        for _ in range(draw.randint(0, 5)):
            passage = draw.choice(passages)
            start = draw.randrange(20)
            words += passage[start: start + draw.randint(1, 25)] + draw.choices("abc", k=draw.randint(0, 9))
        rows.append((100 + i, draw.choice([" ", "\n", "\t\x0b"]).join(words), "a"))
    rows += rows[40:60] + [(1000 + i, rows[50][1], "b") for i in range(200)]
    assert found(clashing(documents(spark, rows)), window) == expected(rows, window)


def test_passages_of_production_length(spark):
    shared, other = prose(1, 60), prose(2, 35)
    rows = [(20 + i, f"{prose(10 + i, 40)} {shared if i % 2 else other} {prose(90 + i, i)}", "a") for i in range(12)]
    rows += [(50, prose(77, 30) + " " + " ".join(shared.split()[20:54]), "a"), (51, prose(78, 200), "a"), (52, (prose(79, 20) + " ") * 3, "a"), *ODD]
    got = found(documents(spark, rows), 35)
    assert got == expected(rows, 35)
    removed = {r[0]: r[3] for r in got}
    assert (removed[21], removed[22], removed[50], removed[51], removed[52], removed[6]) == (60, 35, 0, 0, 60, 40_000)


def test_no_documents(spark):
    assert repeated_passages(documents(spark, [])).count() == 0


def test_equal_windows_pick_equal_blocks_without_gaps():
    draw = np.random.default_rng(2)
    words = word_hashes([bytes([x]) for x in draw.integers(0, 3, 500)])
    window, block = 9, 5
    hashes, position, first, last = reference_blocks(words, window)
    assert np.diff(position).max() <= block and first[0] == 0 and last[-1] == len(words) - window
    assert (first[1:] == last[:-1] + 1).all() and ((position >= last) & (position + block <= first + window)).all()
    place = {}
    for h, p, a, b in zip(hashes, position, first, last):
        for start in range(a, b + 1):
            run = words[start: start + window].tobytes()
            assert place.setdefault(run, (h, p - start)) == (h, p - start)


def test_hashes_and_minima_of_runs():
    words = word_hashes([b"a", b"b", b"c", b"a", b"b", b"c", b"a", b"c"])
    for length in range(1, 9):
        hashes = run_hashes(words, length, np.uint64(2**40 + 1))
        runs = [words[i: i + length].tobytes() for i in range(9 - length)]
        assert len(set(hashes.tolist())) == len(set(runs)) == len(set(zip(hashes.tolist(), runs)))
        least = least_in_runs(words, length)
        assert least.tolist() == [i + int(words[i: i + length].argmin()) for i in range(9 - length)]
