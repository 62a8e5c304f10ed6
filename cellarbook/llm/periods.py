"""Words that repeat periodically within a text, found in one pass.

Two equal words `period` places apart lie on the diagonal of that lag.  The
pass over the words keeps the diagonals that match at the moment and where
each began; when one breaks off after enough words, it is a run and is
reported at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from cellarbook.llm.text import batched, rows

_WORDS = re.compile(r"[^ \t-\r]+")

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("text", pa.string())])


def periodic_runs(words: Sequence[str], exponent: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each longest stretch with that period, sorted.

    A run has at least `shortest` words and `exponent` (3 or more) periods.
    Its diagonal then matches so often in a row that it passes a word whose
    number the largest power of two up to the lag divides.  Only there does a
    diagonal need to be taken up, so each word looks at few of its earlier
    occurrences: n log n of them in all, even if all words are equal.
    """
    found: list[tuple[int, int, int]] = []
    began: dict[int, int] = {}  # lag of each matching diagonal: its first matching word
    latest: dict[str, int] = {}
    before: list[int] = []  # the previous occurrence of each word, or -1

    def ends(at: int, lags: list[int]) -> None:
        starts = set()
        for lag in sorted(lags):
            start = began.pop(lag) - lag
            if at - start >= max(shortest, exponent * lag) and start not in starts:  # the same stretch with a multiple of its period is no new run
                starts.add(start)
                found.append((start, at - start, lag))

    for at, word in enumerate(words):
        if began and (broken := [lag for lag in began if words[at - lag] != word]):
            ends(at, broken)
        earlier = latest.get(word, -1)
        latest[word] = at
        before.append(earlier)
        reach = 2 * (at & -at)
        if earlier < 0 or at - earlier >= reach:
            continue
        matching, back = sorted(began.items(), reverse=True), 0
        while earlier >= 0 and at - earlier < reach:
            lag = at - earlier
            while matching and matching[-1][0] < lag:
                back = max(back, at - matching.pop()[1])
            # A shorter period that holds for so many words leaves no room for another one.
            if lag not in began and back < lag:
                first = at
                while first > lag and words[first - 1] == words[first - 1 - lag]:
                    first -= 1
                began[lag] = first
                back = max(back, at - first)
            earlier = before[earlier]
    ends(len(words), list(began))
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_periodic_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """Every document's words counted, its periodic `runs` and its `text` without the repeats.

    Words are separated by ASCII white space and compared exactly.  `text` has
    the words left, joined by single spaces, when each run is cut to its first
    period; a word goes if any run has it behind that.  A null or empty text has
    no words and no runs; repeated rows and rows without `doc_id` are passed
    through; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def searched() -> Iterator[tuple]:
            for row in rows(batches):
                words = _WORDS.findall(row["text"] or "")
                runs = periodic_runs(words, exponent, shortest)
                kept, done = [], 0
                for first, last in sorted((start + period, start + length) for start, length, period in runs):
                    kept += words[done:first]
                    done = max(done, last)
                kept += words[done:]
                yield row["doc_id"], len(words), [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], " ".join(kept)

        yield from batched(searched(), SCHEMA, 512)

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
