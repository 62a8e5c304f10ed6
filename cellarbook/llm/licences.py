"""Licence scan: matching statistics of texts against a suffix automaton of licence wordings.

All template wordings and fixed phrases form one generalised suffix automaton
over words.  A text streams through it once; at every word the automaton knows
the longest run of words, ending there, that occurs in some template.  Long
runs are chained in template order into covered spans, and a template counts
as present when its chain covers enough of its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from cellarbook.llm.text import batched, rows

#: Phrases that name a licence, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Public notices by which works declare their licence, and their labels.
TEMPLATES = {
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
}

#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])
_DDL = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label:string,start:long,end:long>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class SuffixAutomaton:
    """Generalised suffix automaton of word sequences; state 0 is the root."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: For each state the (sequence, end position) of the places where its words end.
        self.ends: list[list[tuple[int, int]]] = [[]]

    def _state(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.next.append(step)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for exactly the words of `state` plus `word`, taken out of the longer `target`."""
        twin = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = twin
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def add(self, name: int, words: Sequence[bytes]) -> None:
        last = 0
        for end, word in enumerate(words, 1):
            target = self.next[last].get(word)
            if target is None:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    target = self.next[state][word]
                    self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
                last = new
            else:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
            self.ends[last].append((name, end))

    def close(self) -> None:
        """Hand every state the end places of the longer states that it is a suffix of, and note all words."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] += self.ends[state]
        self.words = {word for step in self.next for word in step}

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """(position, state, length) of the longest known run that ends at each word, where there is one."""
        steps, known, state, length, before = self.next, self.words, 0, 0, -2
        for at in [i for i, w in enumerate(words) if w in known]:
            if at != before + 1:
                state = length = 0
            word, before = words[at], at
            while state and word not in steps[state]:
                state = self.link[state]
                length = self.length[state]
            state = steps[state][word]
            length += 1
            yield at, state, length


class LicenceScanner:
    """Finds licence phrases and template spans in the words of a text."""

    def __init__(self, templates: Mapping[str, Sequence[str]], phrases: Mapping[str, str], min_run: int, coverage: float) -> None:
        self.min_run, self.coverage = min_run, coverage
        self.labels = [label for label, texts in templates.items() for _ in texts]
        self.sizes = [len(words_of(t)) for texts in templates.values() for t in texts]
        self.automaton = SuffixAutomaton()
        for name, text in enumerate(t for texts in templates.values() for t in texts):
            self.automaton.add(name, words_of(text))
        whole = {-1 - n: (len(words_of(p)), label) for n, (p, label) in enumerate(phrases.items())}
        for name, phrase in zip(whole, phrases, strict=True):
            self.automaton.add(name, words_of(phrase))
        self.automaton.close()
        #: For each state the phrases that its words end with.
        length, link = self.automaton.length, self.automaton.link
        self.phrases = [{whole[n] for n, end in ends if n < 0 and length[link[state]] < end == whole[n][0] <= length[state]} for state, ends in enumerate(self.automaton.ends)]
        for state in sorted(range(1, len(length)), key=length.__getitem__):
            self.phrases[state] |= self.phrases[link[state]]
        self.places = [[(n, end) for n, end in ends if n >= 0] for ends in self.automaton.ends]

    def scan(self, words: Sequence[bytes]) -> tuple[list[tuple[int, str]], dict[str, tuple[float, int, int]]]:
        """Phrase places (start word, label), and for each label its best template chain (covered share, start, end)."""
        base, runs = [], []
        held = None
        for at, state, length in self.automaton.matches(words):
            base += [(at - size + 1, label) for size, label in self.phrases[state] if size <= length]
            if held and (at != held[0] + 1 or length != held[2] + 1):
                runs.append(held)
            held = (at, state, length)
        runs += [held] if held else []
        chains: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        for at, state, length in runs:
            for name, end in self.places[state] if length >= min(self.min_run, max(self.sizes, default=0)) else ():
                chains[name].append((at - length + 1, at + 1, end - length, end))
        found: dict[str, tuple[float, int, int]] = {}
        for name, parts in chains.items():
            share, start, end = self._chain(parts, self.sizes[name])
            if share >= self.coverage and share > found.get(self.labels[name], (0,))[0]:
                found[self.labels[name]] = (share, start, end)
        return base, found

    def _chain(self, parts: list[tuple[int, int, int, int]], size: int) -> tuple[float, int, int]:
        """Best run of parts in text and template order within twice the template's length: share covered, start, end."""
        best, open_chains = (0.0, 0, 0), []
        for start, end, low, high in sorted(parts):
            covered, first, reached = high - low, start, high
            open_chains = [c for c in open_chains if c[1] > start - 2 * size]
            for words, began, until, mark in open_chains:
                gain = high - max(low, mark)
                if until <= end and mark < high and began > end - 2 * size and words + gain > covered:
                    covered, first = words + gain, began
            open_chains.append((covered, first, end, reached))
            best = max(best, (min(1.0, covered / size), first, end), key=lambda b: b[0])
        return best


def scan_licences(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES, min_run: int = 4, coverage: float = 0.8) -> DataFrame:
    """One row per document with the licences that its text declares.

    `n_base`, `first_word`, `last_word` and `base_labels` describe the places of
    `phrases`; `labels` adds the templates of which a chain of runs of at least
    `min_run` words covers the share `coverage`, with their `spans` (in words);
    `score` is the largest covered share, 1 where a phrase stands.

    A null or empty text has no words, no labels and score 0; a null `doc_id`
    and repeated rows are passed through.  Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(templates, phrases, min_run, coverage)

        def found() -> Iterator[tuple]:
            for row in rows(batches):
                words = words_of(row["text"])
                base, spans = scanner.scan(words)
                starts, named = [s for s, _ in base], {label for _, label in base}
                score = 1.0 if base else max((s for s, _, _ in spans.values()), default=0.0)
                yield row["doc_id"], len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(named)), ",".join(sorted(named | set(spans))), score, [{"label": k, "start": s, "end": e} for k, (_, s, e) in sorted(spans.items())]

        yield from batched(found(), SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(scan, _DDL)
