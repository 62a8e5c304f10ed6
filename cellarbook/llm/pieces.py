"""Token counts by greedy longest match, in time linear in the text and without building the pieces.

The vocabulary is a trie over bytes.  Every node has a failure link to the
node that is left once the longest pieces at its front are taken off, and the
number of pieces taken off, so a word is counted in one pass over its bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cellarbook.llm.text import batched, rows

#: How the rank files of byte-level vocabularies split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_tokens", pa.int64()), ("n_bytes", pa.int64())])


def read_vocabulary(lines: Iterable[str]) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank per line."""
    return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter:
    """Counts the pieces that greedy longest match cuts a byte string into."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        self.next: list[dict[int, int]] = [{}]
        whole = set()
        for piece in {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next.append({})
                    self.next[node][byte] = len(self.next) - 1
                node = self.next[node][byte]
            whole.add(node)
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for node in level:
                for byte, child in self.next[node].items():
                    below.append(child)
                    if child in whole:
                        self.fail[child], self.popped[child] = 0, 1
                        continue
                    state, count = self.fail[node], self.popped[node]
                    while byte not in self.next[state]:
                        count += self.popped[state]
                        state = self.fail[state]
                    self.fail[child], self.popped[child] = self.next[state][byte], count
            level = below

    def count(self, word: bytes) -> int:
        node = total = 0
        for byte in word:
            while byte not in self.next[node]:
                total += self.popped[node]
                node = self.fail[node]
            node = self.next[node][byte]
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total


def count_pieces(docs: DataFrame, vocabulary: Iterable[bytes], pattern: str = WORDS, remembered: int = 200_000) -> DataFrame:
    """Words, tokens and bytes of every text.

    Single bytes always count as pieces, so every text can be cut.  Each task
    remembers the counts of about `remembered` words and starts afresh beyond
    that, which changes only the time it takes.  A null or empty text has no tokens; a null `doc_id` and
    repeated rows are passed through.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(set(vocabulary)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, split = PieceCounter(shared.value), regex.compile(pattern).findall
        known: dict[str, int] = {}

        def counted() -> Iterator[tuple]:
            for row in rows(batches):
                text = row["text"] or ""
                words = split(text)
                if len(known) > remembered:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = counter.count(word.encode())
                yield row["doc_id"], len(words), sum(map(known.__getitem__, words)), len(text.encode())

        yield from batched(counted(), SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long, n_bytes long")
