"""Licence notices, found with a suffix automaton over the words of known notices.

All notices go into one suffix automaton whose letters are words. A text is streamed
through it word by word: after each word the automaton says how many of the last words
stand together in some notice (the matching statistics). Where such a match can't go on,
it is kept if it is long enough. Matches that lie in the same order in the text and in a
notice are chained, and a notice counts as present when its chain covers most of it.

Short phrases that must stand word for word are part of the automaton too: they end
wherever the automaton is in their state, or in one whose strings end with them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.tables import read_table

#: Phrases that name a licence wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening or typical passages of common licence notices, by label.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

#: Fewest words that a match must have to count towards a notice.
LEAST_MATCH = 3

#: Share of a notice's words that a chain of matches must cover.
LEAST_COVERED = 0.8

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case; every character beyond ASCII counts as a letter."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


class NoticeAutomaton:
    """A generalised suffix automaton of notices and phrases; state 0 stands for no words."""

    def __init__(self, notices: list[tuple[str, str]], phrases: dict[str, str]):
        self.notices = [(label, words_of(text)) for label, text in notices]
        self.phrases = [(label, words_of(text)) for text, label in phrases.items()]
        self.arcs: list[dict[bytes, int]] = [{}]
        self.length, self.link = [0], [-1]
        ends: list[list[tuple[int, int]]] = [[]]
        for k, (_, words) in enumerate(self.notices + self.phrases):
            last = 0
            for i, word in enumerate(words, 1):
                last = self._extend(last, word, ends)
                if k < len(self.notices):
                    ends[last].append((k, i))
        self.ends = ends
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] = self.ends[self.link[state]] + self.ends[state]
        self.whole = {self._walk(words): k for k, (_, words) in enumerate(self.phrases)}
        self.phrase_ends = [self._phrases(state) for state in range(len(self.length))]
        self.vocabulary = {word for _, words in self.notices + self.phrases for word in words}

    def _extend(self, last: int, word: bytes, ends: list) -> int:
        """Add a word after the string that ends in state `last`; the state where it then ends."""
        def new(length: int, arcs: dict, link: int) -> int:
            self.length.append(length)
            self.arcs.append(arcs)
            self.link.append(link)
            ends.append([])
            return len(self.length) - 1

        def split(source: int, target: int) -> int:
            """The state for the strings of `target` that are no longer than one word after `source`."""
            if self.length[target] == self.length[source] + 1:
                return target
            copy = new(self.length[source] + 1, dict(self.arcs[target]), self.link[target])
            self.link[target] = copy
            while source >= 0 and self.arcs[source].get(word) == target:
                self.arcs[source][word] = copy
                source = self.link[source]
            return copy

        if word in self.arcs[last]:
            return split(last, self.arcs[last][word])
        state, source = new(self.length[last] + 1, {}, 0), last
        while source >= 0 and word not in self.arcs[source]:
            self.arcs[source][word] = state
            source = self.link[source]
        if source >= 0:
            self.link[state] = split(source, self.arcs[source][word])
        return state

    def _walk(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self.arcs[state][word]
        return state

    def _phrases(self, state: int) -> list[tuple[int, int]]:
        """Phrases that strings of this state end with, each with the length that a match needs for it."""
        found = []
        while state > 0:
            if state in self.whole:
                found.append((self.whole[state], len(self.phrases[self.whole[state]][1])))
            state = self.link[state]
        return found

    def stream(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Places of phrases, as (start, phrase), and the matches that can't go on, as (end, length, state)."""
        arcs, lengths, link, vocabulary = self.arcs, self.length, self.link, self.vocabulary
        places, matches = [], []
        state = length = 0
        for i, word in enumerate(words):
            if word not in vocabulary:
                if length >= LEAST_MATCH:
                    matches.append((i, length, state))
                state = length = 0
                continue
            if word not in arcs[state]:
                if length >= LEAST_MATCH:
                    matches.append((i, length, state))
                while state and word not in arcs[state]:
                    state = link[state]
                length = lengths[state]
            state, length = arcs[state][word], length + 1
            places += [(i + 1 - n, phrase) for phrase, n in self.phrase_ends[state] if n <= length]
        if length >= LEAST_MATCH:
            matches.append((len(words), length, state))
        return places, matches

    def covered(self, matches: list[tuple[int, int, int]]) -> dict[str, float]:
        """The largest share of a notice that a chain of matches covers, by label."""
        by_notice: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for end, length, state in matches:
            for notice, notice_end in self.ends[state]:
                by_notice[notice].append((end, notice_end, length))
        best: dict[str, float] = defaultdict(float)
        for notice, found in by_notice.items():
            label, words = self.notices[notice]
            sums: list[int] = []
            first = 0
            for k, (end, notice_end, length) in enumerate(found):
                while found[first][0] < end - length - len(words):  # farther apart than the notice is long
                    first += 1
                before = 0
                for j in range(first, k):
                    # what overlaps in the text or in the notice counts once
                    over = max(0, found[j][0] - end + length, found[j][1] - notice_end + length)
                    if found[j][0] < end and found[j][1] < notice_end and over < length:
                        before = max(before, sums[j] - over)
                sums.append(length + before)
            best[label] = max(best[label], min(1.0, max(sums) / len(words)))
        return best

    def scan(self, text: str | None) -> tuple:
        """Words, phrase places, their first and last start, labels of phrases, all labels, and the score.

        The score is the largest share of any notice that was found, or 1 with a phrase.
        """
        words = words_of(text or "")
        places, matches = self.stream(words)
        covered = self.covered(matches) if matches else {}
        base = {self.phrases[phrase][0] for _, phrase in places}
        labels = base | {label for label, share in covered.items() if share >= LEAST_COVERED}
        starts = [start for start, _ in places]
        return (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), 1.0 if base else max(covered.values(), default=0.0),
        )


def scan_licences(docs: DataFrame, automaton: NoticeAutomaton, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: how many phrases it has and where, and the labels of its licences.

    Null and empty texts have no words, no places (null) and empty labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    columns = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    @F.arrow_udf(columns)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, kinds = zip(*(x.split() for x in columns.split(", ")))
        kinds = [{"long": pa.int64(), "double": pa.float64(), "string": pa.string()}[x] for x in kinds]
        for texts in batches:
            rows = [shared.value.scan(x.as_py()) for x in texts]
            yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], list(names))

    return docs.select(id_col, scan(text_col).alias("found")).select(id_col, "found.*")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(read_table(spark, folder, "documents"), NoticeAutomaton(NOTICES, PHRASES))
