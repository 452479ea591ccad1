"""Benchmark passages in documents, found by shared q-grams on neighbouring diagonals.

The q-gram lemma: a passage of n characters that was edited e times still shares at least
n - q + 1 - q*e of its q-grams with the original, and shifts their positions by at most e.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.storage import ROW_KEY, row_key, stored
from lakekit.sources.tables import read_table

Q = 8
WINDOW = 80  # characters of a passage that must be found, wherever in the item it starts
EDITS = 0.1  # edits allowed for each character
EXACT_BELOW = 40  # shorter items are searched for as they are: edits would leave too little of them
LEAST_CHARS = 20
FILTER_BITS = 22
CHARS_AT_ONCE = 1_000_000
GAP = "\0" * (math.floor(EDITS * WINDOW) + 1)  # more characters than a passage may have edits
ALIGNED_AT_ONCE, PLACES_AT_ONCE = 4096, 500_000
SHORT_Q = 4  # of the q-grams that are counted before a window is aligned


def edit_budget(size: int) -> int:
    """Edits that a passage of ``size`` characters may have."""
    return math.floor(EDITS * size) if size >= EXACT_BELOW else 0


def normalised(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().replace("\0", " ").split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit number for the ``Q`` characters from each position on."""
    grams, factor, width = codes.astype(np.uint64), 0x9E3779B97F4A7C15, 1
    while width < Q:
        grams = grams[:-width] + grams[width:] * np.uint64(factor)
        factor, width = factor * factor % (1 << 64), 2 * width
    return grams


def _short(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FILTER_BITS)


def _runs(equal: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` true values in a row start."""
    width = 1
    while 2 * width <= size:
        equal, width = equal[:-width] & equal[width:], 2 * width
    return equal[: len(equal) - size + width] & equal[size - width:]


class Passages:
    """The q-grams of benchmark items (normalised, with at least ``Q`` characters) and their windows."""

    def __init__(self, texts: list[str]):
        codes = [_codes(t) for t in texts]
        self.codes = np.concatenate(codes) if codes else np.zeros(0, dtype=np.uint32)
        self.sizes = np.array([len(c) for c in codes], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.longest = int(self.sizes.max(initial=1))
        self.band = 2 * math.ceil(EDITS * WINDOW)
        grams = [_grams(c) for c in codes]
        order = np.argsort(np.concatenate(grams), kind="stable") if grams else np.zeros(0, dtype=np.int64)
        everything = np.concatenate(grams)[order] if grams else np.zeros(0, dtype=np.uint64)
        self.grams, self.first, self.count = np.unique(everything, return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.known = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.known[_short(self.grams)] = True
        self.window = np.minimum(WINDOW, self.sizes)
        self.budget = np.array([edit_budget(w) for w in self.window.tolist()], dtype=np.int64)
        self.needed = self.window - Q + 1 - Q * self.budget

    def regions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows with which ``codes`` shares enough q-grams on a band: item, first and last window, first diagonal.

        Bands overlap by half, so each shift that the edits can cause lies whole in some band.
        """
        grams = _grams(codes) if len(codes) >= Q else np.zeros(0, dtype=np.uint64)
        at = np.flatnonzero(self.known[_short(grams)])
        row = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[row] == grams[at]
        at, row = at[real], row[real]
        count = self.count[row]
        hit = np.repeat(self.first[row] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, place = self.item[hit], self.place[hit]
        band = (np.repeat(at, count) - place + self.longest) // self.band + 1
        bands = (len(codes) + self.longest) // self.band + 3
        region = np.concatenate([item * bands + band, item * bands + band - 1])
        shared = np.sort(region * self.longest + np.tile(place, 2))

        # As many q-grams in a row as are needed, if they fit in one window, admit every window around them.
        region = shared // self.longest
        item = region // bands
        last = np.arange(len(shared)) + self.needed[item] - 1
        span = self.window[item] - Q
        final = shared[np.minimum(last, len(shared) - 1)]
        fits = (last < len(shared)) & (final <= np.minimum(shared + span, (region + 1) * self.longest - 1))
        region, item, base = region[fits], item[fits], region[fits] * self.longest
        low = np.maximum(final[fits] - span[fits], base)
        high = np.minimum(shared[fits], base + self.sizes[item] - self.window[item])
        low[1:] = np.maximum(low[1:], high[:-1] + 1)  # windows that the q-grams before admit as well
        new = low <= high
        item, region, base, low, high = item[new], region[new], base[new], low[new], high[new]
        begins = np.r_[True, low[1:] != high[:-1] + 1][: len(low)]
        ends = np.r_[begins[1:], True][: len(low)]
        diagonal = (region % bands - 1) * self.band - self.longest
        return item[begins], (low - base)[begins], (high - base)[ends], diagonal[begins]

    def matches(self, codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Item, window, position in ``codes`` and edits of each window found within its edit budget."""
        item, low, high, diagonal = self.regions(codes)
        margin = self.longest + 4 * self.band  # so that every band lies in the text
        text, diagonal = np.pad(codes, margin), diagonal + margin
        part = np.cumsum(high - low + WINDOW) // PLACES_AT_ONCE
        out = set()
        for size, number in sorted(set(zip(self.window[item].tolist(), part.tolist()))):
            runs = (self.window[item] == size) & (part == number)
            found, window, first, copy = self._likely(text, item[runs], low[runs], high[runs], diagonal[runs], size)
            whole = copy >= 0
            out.update((i, w, c - margin, 0) for i, w, c in zip(*(x[whole].tolist() for x in (found, window, copy))))
            found, window, first = found[~whole], window[~whole], first[~whole]
            for at in range(0, len(found), ALIGNED_AT_ONCE):
                i, w = found[at: at + ALIGNED_AT_ONCE], window[at: at + ALIGNED_AT_ONCE]
                edits, ends = self._align(text, self.starts[i] + w, first[at: at + ALIGNED_AT_ONCE], size)
                good = edits <= self.budget[i]
                out.update(zip(*(x[good].tolist() for x in (i, w, ends - size - margin, edits))))
        return sorted(out)

    def _likely(self, text: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray, diagonal: np.ndarray,
                size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The windows of the runs that also share enough shorter q-grams with their band.

        Returns item, window, where its band begins in ``text``, and where an unedited copy of it is there, or -1.
        """
        places = high - low + size
        run = np.repeat(np.arange(len(places)), places)
        nth = np.arange(len(run)) - (np.cumsum(places) - places)[run]
        place = low[run] + nth
        own, first = self.codes[self.starts[item][run] + place], place + diagonal[run]
        shared = np.zeros(len(run) - SHORT_Q + 1, dtype=bool)
        copy = np.full(len(run) - size + 1, -1)
        for shift in range(2 * self.band):
            equal = text[first + shift] == own
            shared |= _runs(equal, SHORT_Q)
            same = np.flatnonzero(_runs(equal, size))
            copy[same] = first[same] + shift
        total = np.r_[0, np.cumsum(shared)]
        enough = total[size - SHORT_Q + 1:] - total[: len(copy)] >= size - SHORT_Q + 1 - SHORT_Q * edit_budget(size)
        at = np.flatnonzero(enough & (nth <= (high - low)[run])[: len(copy)])
        return item[run[at]], place[at], first[at], copy[at]

    def _align(self, text: np.ndarray, windows: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Least edits between each window and a stretch of the text on its band, and where that ends.

        ``windows`` are places in the items' characters, ``first`` where their bands begin in the text.  Only cells
        within the band, widened by the edit budget, are computed, a row at a time for all windows.
        """
        budget = edit_budget(size)
        width = 2 * self.band + 2 * budget + 1
        first = first - budget
        columns = np.arange(width, dtype=np.int16)[:, None]
        text = text[first + np.arange(width + size)[:, None]]
        cost = np.zeros((width, len(windows)), dtype=np.int16)  # a match may start anywhere in the band
        for row in range(size):
            best = cost + (text[row: row + width] != self.codes[windows + row])
            np.minimum(best[:-1], cost[1:] + np.int16(1), out=best[:-1])
            cost = np.minimum.accumulate(best - columns, axis=0) + columns
        end = cost.argmin(axis=0)
        return cost[end, np.arange(len(windows))], first + size + end


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """The benchmark's items in blocks of about ``block_chars`` characters, each small enough to send to every task."""
    rows = benchmark.select("item_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for block in range(blocks):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, block_chars: int = 2_000_000, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with up to one edit in ten characters.

    A passage is any 80 characters in a row of the item (the whole item if it is shorter), compared in
    lower case with single spaces.  Items of under 40 characters are found only as they are and between word
    boundaries; those of under ``least_chars`` (8 at least) say too little to identify a benchmark and are left out.
    A larger benchmark is handled in blocks, each held against all documents.

    Returns one row per document row and item found: ``doc_id``, ``item_id``, ``n_windows`` (how many of the item's
    passages, which overlap, were found), ``edits`` (the fewest of a passage), ``position`` (of the first, in the normalised text).  Null texts hold nothing.
    """
    types = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {types[0]}, item_id {types[1]}, n_windows int, edits int, position long"
    context = docs.sparkSession.sparkContext
    found = [docs.sparkSession.createDataFrame([], schema)]
    for items in _blocks(benchmark, block_chars):
        items = [(name, text) for name, text in ((i, normalised(t)) for i, t in items) if len(text) >= max(least_chars, Q)]
        if items:
            sent = context.broadcast(items)
            found.append(docs.select("doc_id", "text").mapInArrow(lambda batches, sent=sent: _search(batches, sent.value), schema))
    return reduce(DataFrame.unionAll, found[1:] or found)


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on over the edges of a part of ``text``."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


def _search(batches: Iterator[pa.RecordBatch], items: list[tuple]) -> Iterator[pa.RecordBatch]:
    passages, names = Passages([text for _, text in items]), [name for name, _ in items]

    def search(ids: list, texts: list[str]) -> pa.RecordBatch:
        """Several texts are searched as one, with gaps that no passage can cross."""
        starts = list(accumulate((len(t) + len(GAP) for t in texts), initial=0))
        best: dict[tuple[int, int], tuple[set[int], int, int]] = {}
        joined = GAP.join(texts)
        for item, window, position, edits in passages.matches(_codes(joined)):
            size = int(passages.sizes[item])
            if size < EXACT_BELOW and not _stands_alone(joined, position, position + size):
                continue
            doc = bisect_right(starts, max(0, position + len(GAP))) - 1
            windows, fewest, first = best.get((doc, item), (set(), edits, position))
            windows.add(window)
            best[doc, item] = windows, min(fewest, edits), min(first, position)
        rows = [(ids[d], names[i], len(w), e, max(0, p - starts[d])) for (d, i), (w, e, p) in best.items()]
        columns = list(zip(*rows)) or [()] * 5
        kinds = [None, None, pa.int32(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)],
                                          ["doc_id", "item_id", "n_windows", "edits", "position"])

    ids, texts, chars = [], [], 0
    for batch in batches:
        for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(name)
            texts.append(normalised(text.as_py()))
            chars += len(texts[-1])
            if chars >= CHARS_AT_ONCE:
                if (out := search(ids, texts)).num_rows:
                    yield out
                ids, texts, chars = [], [], 0
    if texts and (out := search(ids, texts)).num_rows:
        yield out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The rows that hold no benchmark passage, whether or not their ids are null or repeated.

    ``least_chars`` is how short an item may be and still drop a document.
    """
    keyed = docs.select(F.struct(*row_key()).alias("doc_id"), "text")
    found = stored(benchmark_passages(keyed, benchmark, least_chars=least_chars).select("doc_id.*").distinct(), "contaminated")
    # The input row travels as one value, so its column names cannot clash with those of the key.
    rows = docs.select(*row_key(), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(found, ROW_KEY, "left_anti").select("row.*")


def benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents``."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
