"""Splitting of texts into the pre-tokens of a byte-level BPE tokenizer, and their ids.

A byte-level BPE tokenizer cuts a text into pre-tokens (a word with the space before it,
a run of digits, ...) and encodes each by itself.  Words repeat far more than texts do,
so encoding each distinct pre-token once saves most of the work and gives the same ids.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pandas as pd

# Splits as the tokenizer does where a text has only characters that PLAIN allows.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Latin scripts and the common punctuation, without characters that Python counts as digits or space and the tokenizer doesn't.
UNUSUAL = re.compile("[^\x00-\x1b\x20-\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧€]")


# Byte-level BPE writes each byte as a character: printable Latin-1 ones as they are, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(0x100) if b not in _PRINTABLE)}


class PreTokenizer:
    """Splits texts and encodes pre-tokens with the tokenizer of a ``.json`` file.

    Special tokens written out in a text are recognised, as the library does by default,
    and stand alone as pre-tokens.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        kind = json.loads(self.tokenizer.to_str())
        split = kind["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or kind["normalizer"]:
            raise ValueError(f"{path} is not a byte-level BPE tokenizer without normalisation")
        self.added = {t.content: [i] for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        special = list(self.added)
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def split(self, text: str) -> list[str]:
        """The pre-tokens of ``text``, which joined give ``text``."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._split(part))]
        return self._split(text)

    def _split(self, text: str) -> list[str]:
        if not UNUSUAL.search(text):
            return WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each pre-token, straight from the tokenizer's BPE model: there is nothing left to split."""
        merge = self.tokenizer.model.tokenize
        return [self.added.get(w) or [t.id for t in merge(w.encode().decode("latin-1").translate(BYTE_LETTERS))] for w in words]


# What a byte can be.  Bytes from 0x80 on belong to letters: texts with other such characters are split by themselves.
_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
KINDS = np.array([_SPACE if b in b"\t\n\x0b\x0c\r " else _DIGIT if b in b"0123456789" else
                  _LETTER if b >= 0x80 or chr(b).isalpha() else _OTHER for b in range(256)], dtype=np.uint8)
# The letter that the BPE model has for each byte.
LETTERS = np.array([BYTE_LETTERS.get(b, b) for b in range(256)], dtype="<u4")
NOT_LATIN = re.compile("[^\x00-\x7f\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]")


def word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether a pre-token starts at each byte of ``data``, texts one after the other that start at ``texts``.

    Runs of letters, digits, space and other characters stand alone, but a blank joins what
    follows it, the last space before a word leaves the ones before it, and endings such as ``'s`` are their own.
    """
    kind = KINDS[data]
    space = kind == _SPACE
    starts = np.ones(len(data), dtype=bool)
    starts[1:] = (kind[1:] != kind[:-1]) & (data[:-1] != 32)
    last = texts[1:] - 1
    of_last = starts[last]
    starts[:-1] |= space[:-1] & ~space[1:]
    starts[last] = of_last  # what follows is another text
    starts[texts] = True

    quotes = np.flatnonzero((data == 39) & starts)
    ends = np.r_[texts, len(data)][np.searchsorted(texts, quotes, side="right")]
    padded = np.r_[data, 0, 0]
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, list(b"stmd")) & (quotes + 1 < ends)
    long = (((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)) & (quotes + 2 < ends)
    starts[quotes[short | long] + 1] = False
    after = np.r_[quotes[short] + 2, quotes[long] + 3]
    starts[after[after < len(data)]] = True
    return starts


class Encoder:
    """Ids of whole texts; the ids of pre-tokens met before are remembered, up to ``memory`` of them.

    Texts are split and their pre-tokens looked up by 64-bit hashes, many at a time.
    """

    def __init__(self, path: str, memory: int = 500_000):
        self.pre, self.memory = PreTokenizer(path), memory
        self.special = {LETTERS[list(w.encode())].tobytes().decode("utf-32-le"): ids for w, ids in self.pre.added.items()}
        draw = np.random.default_rng(0)
        self.letters = draw.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.factor = 0x9E3779B97F4A7C15
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids = np.zeros(0, dtype=np.uint16)
        self.starts = np.zeros(1, dtype=np.int64)

    def _hashes(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """A hash of the bytes between each two ``edges``."""
        if len(self.powers) <= len(data):
            steps = np.full(len(data) + 1, self.factor, dtype=np.uint64)
            back = np.full(len(data) + 1, pow(self.factor, -1, 1 << 64), dtype=np.uint64)
            steps[0] = back[0] = 1
            self.powers, self.inverses = np.cumprod(steps), np.cumprod(back)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.letters[data] * self.powers[: len(data)], out=total[1:])
        return np.diff(total[edges]) * self.inverses[edges[:-1]]

    def _edges(self, texts: list[str], data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where each pre-token starts in ``data``, and its end."""
        starts = word_starts(data, np.unique(first[:-1][first[:-1] < first[1:]]))
        special = self.pre.special
        for text, a, b in zip(texts, first, first[1:]):
            if not text.isascii() and NOT_LATIN.search(text) or special and special.search(text):
                sizes = [len(w.encode()) for w in self.pre.split(text)]
                starts[a:b] = False
                starts[a + np.cumsum([0, *sizes[:-1]])] = True
        return np.r_[np.flatnonzero(starts), len(data)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after the other, and how many each text has."""
        raw = [t.encode() for t in texts]
        first = np.cumsum([0, *map(len, raw)])
        joined = b"".join(raw)
        if not joined:
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
        data = np.frombuffer(joined, dtype=np.uint8)
        edges = self._edges(texts, data, first)
        word, kinds = pd.factorize(self._hashes(data, edges))
        kinds = kinds.tolist()
        new = [k for k, x in enumerate(kinds) if x not in self.places]
        if len(self.places) + len(new) > self.memory and self.places:
            self._forget()
            new = list(range(len(kinds)))
        if new:
            seen = np.zeros(len(kinds), dtype=np.int64)
            seen[word[::-1]] = np.arange(len(word) - 1, -1, -1)
            at = seen[new]
            letters = LETTERS[data].tobytes().decode("utf-32-le")
            words = [letters[a:b] for a, b in zip(edges[at].tolist(), edges[at + 1].tolist())]
            merge, special = self.pre.tokenizer.model.tokenize, self.special
            found = [special[w] if w in special else [t.id for t in merge(w)] for w in words]
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            self.places.update(zip([kinds[k] for k in new], range(len(self.places), len(self.places) + len(new))))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes.sum()))])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

        at = np.fromiter(map(self.places.__getitem__, kinds), dtype=np.int64, count=len(kinds))[word]
        size = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.starts[at] - ends + size, size) + np.arange(int(ends[-1]))]
        return ids.astype(np.uint32), np.diff(np.r_[0, ends][np.searchsorted(edges, first)])
