"""Licence phrases and notices in documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.suffix_automaton import SuffixAutomaton
from lakekit.sources.tables import read_table

# Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The usual notices by which a work is put under a licence, and the licence's short name.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "cc-by-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
    ],
    "cc-by-nc-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
}

LEAST_WORDS = 3  # of a match that counts towards a notice
MOST_GAP = 12  # words between two matches of one notice
COVERED = 0.8  # of a notice's words, for its label

# A-Z in lower case; other ASCII characters than letters and digits part words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class LicenceScanner:
    """Finds phrases wherever their words stand together, and notices of which enough is there in order."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES):
        self.labels = [*phrases.values(), *(label for label, texts in notices.items() for _ in texts)]
        texts = [words_of(t) for t in [*phrases, *(t for texts in notices.values() for t in texts)]]
        self.sizes, self.n_phrases = [len(t) for t in texts], len(phrases)
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
        self.automaton = SuffixAutomaton([[self.vocabulary[w] for w in t] for t in texts])
        # A state's runs close the phrases of its own and of all states that its links lead to.
        self.closes: list[list[int]] = [[] for _ in self.automaton.next]
        for phrase, text in enumerate(texts[: self.n_phrases]):
            *_, (_, state, _) = self.automaton.matches(self.vocabulary[w] for w in text)
            self.closes[state].append(phrase)
        for state in sorted(range(1, len(self.closes)), key=self.automaton.longest.__getitem__):
            self.closes[state] = self.closes[state] + self.closes[self.automaton.link[state]]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Phrases as (label, first word), and notices as (label, first word, last word, share covered)."""
        places, parts = [], defaultdict(list)
        last = None

        def keep(position: int, state: int, length: int) -> None:
            if length >= LEAST_WORDS:
                for text, end in self.automaton.ends[state]:
                    if text >= self.n_phrases and end + 1 >= length:
                        parts[text].append((position - length + 1, end - length + 1, length))

        for match in self.automaton.matches(map(self.vocabulary.get, words)):
            position, state, length = match
            for phrase in self.closes[state]:
                if length >= self.sizes[phrase]:
                    places.append((self.labels[phrase], position - self.sizes[phrase] + 1))
            if last and (position, length) != (last[0] + 1, last[2] + 1):
                keep(*last)
            last = match
        if last:
            keep(*last)
        return places, [span for text, found in parts.items() for span in self._chains(text, found)]

    def _chains(self, text: int, parts: list[tuple[int, int, int]]) -> Iterator[tuple[str, int, int, float]]:
        """Chains of matches that follow each other both in the document and in the notice, best first."""
        parts.sort()
        best: list[tuple[int, int]] = []  # words covered by the best chain that a match ends, and the chain's first word
        reach = 0
        for i, (start, offset, length) in enumerate(parts):
            covered, first = length, start
            while parts[reach][0] + self.sizes[text] + MOST_GAP < start:
                reach += 1
            for j in range(reach, i):
                before, at, size = parts[j]
                # Matches may overlap by words that both hold; these count once.
                shared = max(0, before + size - start, at + size - offset)
                if before < start and at < offset and shared < length and start - before - size <= MOST_GAP:
                    covered, first = max((covered, first), (best[j][0] + length - shared, best[j][1]), key=lambda c: (c[0], -c[1]))
            best.append((covered, first))
        spans = sorted(((covered, -first, start + length - 1) for (covered, first), (start, _, length) in zip(best, parts)), reverse=True)
        for _, group in groupby(sorted(spans, key=lambda s: (s[1], -s[0])), key=lambda s: s[1]):
            covered, first, end = next(group)
            yield self.labels[text], -first, end, min(1.0, covered / self.sizes[text])


def licence_spans(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every text, word by word.

    A suffix automaton of all phrases and notices gives, for each word, the longest known run
    that it ends; long runs that follow each other as in a notice are chained into spans.

    Returns one row per input row: ``doc_id``, ``n_words``, ``phrases`` (``label``, ``word``) and
    ``notices`` (``label``, ``first_word``, ``last_word``, ``covered``).  Null and empty texts have no words.
    """
    phrase = pa.struct([("label", pa.string()), ("word", pa.int64())])
    notice = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text.as_py())
                places, spans = scanner.scan(words)
                rows.append((len(words), [dict(zip(("label", "word"), p)) for p in places],
                             [dict(zip(("label", "first_word", "last_word", "covered"), s)) for s in spans]))
            counts, places, spans = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, type=pa.int64()), pa.array(places, type=pa.list_(phrase)),
                                              pa.array(spans, type=pa.list_(notice))], ["doc_id", "n_words", "phrases", "notices"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"""doc_id {id_type}, n_words long, phrases array<struct<label string, word long>>,
        notices array<struct<label string, first_word long, last_word long, covered double>>""")


def licence_labels(docs: DataFrame) -> DataFrame:
    """The licences that each text names: where its phrases stand, and labels with those of notices it covers by 80 %.

    ``score`` is 1 with a phrase, otherwise the greatest share of a notice that the text covers.
    """
    found = licence_spans(docs)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    phrases = F.col("phrases.label")
    notices = F.filter("notices", lambda n: n["covered"] >= COVERED)
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.concat(phrases, F.transform(notices, lambda n: n["label"]))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"))


def licence_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of all ``documents``."""
    return licence_labels(read_table(spark, tables_dir, "documents"))
