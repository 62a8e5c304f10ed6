"""Best-fit packing of tokenised documents into sequences of a fixed length.

Lengths are small integers, so the corpus is packed by its histogram of
lengths: a sequence is filled greedily, then its smallest document gives way to
two waiting ones that fill the widened gap more tightly, and the pattern found
is repeated for as long as its lengths last.  The plan has a few thousand rows
whatever the size of the corpus; every piece finds its place in it by its rank
among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellarbook.llm.tables import written
from cellarbook.llm.text import batched, rows

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])


#: Control characters that `str.split` takes for white space and tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORDS = re.compile(r"[\S\x1c-\x1f]+")
#: Words of ASCII and Latin-1 letters, digits and ASCII signs, and how they fall into parts once lower-cased.
_LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
#: How byte-level vocabularies write bytes: visible Latin-1 characters stand for themselves, the others follow from 256 on.
_VISIBLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_BYTES = {b: chr(b) for b in _VISIBLE} | {b: chr(256 + k) for k, b in enumerate(sorted(set(range(256)).difference(_VISIBLE)))}


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes.

    The tokenizer's rules never join characters across white space, so the ids
    of recently seen words are remembered instead of worked out again.  Where
    the tokenizer lower-cases and splits words as `_PARTS` does, which is tried
    out first, words of Latin letters go straight to its merges.  About
    `remembered` words are kept, fewer where they are long; when half of these
    are new, those not seen since the last time are forgotten.
    """

    def __init__(self, path: str, remembered: int = 500_000) -> None:
        self.tokenizer, self.known, self.older, self.remembered, self.letters = Tokenizer.from_file(path), {}, {}, remembered, 0
        tried = ["Don't", "ÉTÉ,", "x1234y--z'll", "façade", "Größe's", "<|a|>", "WE'VE", "ñandú&&&", "THE!!"]
        self.direct = all(self._merged(word) == self._encoded([word])[0] for word in tried)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)").search

    def _encoded(self, words: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _merged(self, word: str) -> bytes:
        merge, ids = self.tokenizer.model.tokenize, []
        for part in _PARTS.findall(word.lower()):
            ids += [token.id for token in merge(part if part.isascii() else part.encode().decode("latin-1").translate(_BYTES))]
        return array("I", ids).tobytes()

    def __call__(self, text: str) -> bytes:
        words = _WORDS.findall(text) if _SEPARATORS.search(text) else text.split()
        if 2 * len(self.known) > self.remembered or self.letters > 8 * self.remembered:
            self.known, self.older, self.letters = {}, self.known, 0
        known, older, other = self.known, self.older, []
        new = set(words).difference(known)
        self.letters += sum(map(len, new))
        for word in new:
            if word in older:
                known[word] = older[word]
            elif self.direct and _LATIN.fullmatch(word) and not self.added(word):
                known[word] = self._merged(word)
            else:
                other.append(word)
        if other:
            known.update(zip(other, self._encoded(other), strict=True))
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file with its remembered words, which the next task of a Python worker finds again."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def tokenise(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """One row per piece of at most `length` tokens of each document and its end mark; `ids` as little-endian 32-bit bytes on demand."""
    schema = PIECES if with_ids else pa.schema(list(PIECES)[:-1])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_file)

        def pieces() -> Iterator[tuple]:
            for row in rows(batches):
                ids = encode(row["text"] or "") + np.array([end_id], "<u4").tobytes()
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    yield (row["doc_id"], piece, at // 4, len(part) // 4, zlib.crc32(part)) + ((part,) if with_ids else ())

        yield from batched(pieces(), schema, 1024)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def _largest(counts: np.ndarray, room: int) -> int:
    """The largest waiting length of at most `room`, or 0."""
    found = np.flatnonzero(counts[: room + 1])
    return int(found[-1]) if len(found) else 0


def _best_two(counts: np.ndarray, room: int, above: int) -> tuple[int, int] | None:
    """Two waiting lengths whose sum comes nearest to `room` from below and exceeds `above`."""
    waiting = np.flatnonzero(counts[: room + 1])
    if not len(waiting):
        return None
    partner = np.searchsorted(waiting, room - waiting, "right") - 1
    first = np.flatnonzero((partner >= 0))
    first, second = waiting[first], waiting[partner[first]]
    fits = (first != second) | (counts[first] > 1)
    first, second = first[fits], second[fits]
    if not len(first) or (best := int(np.argmax(first + second))) < 0 or first[best] + second[best] <= above:
        return None
    return int(first[best]), int(second[best])


def plan_sequences(histogram: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, per sequence, sequences, first sequence, offset)."""
    counts = np.zeros(length + 1, np.int64)
    for size, n in histogram.items():
        counts[size] = n
    used, sequence, plan = np.zeros(length + 1, np.int64), 0, []
    while (size := _largest(counts, length)) > 0:
        pattern: Counter[int] = Counter()
        room = length
        while size:
            fit = min(int(counts[size]), room // size)
            pattern[size] += fit
            counts[size] -= fit
            room -= fit * size
            size = _largest(counts, room)
        if room and len(pattern) + max(pattern.values()) > 2:
            smallest = min(pattern)
            if two := _best_two(counts, room + smallest, smallest):
                pattern[smallest] -= 1
                counts[smallest] += 1
                for s in two:
                    pattern[s] += 1
                    counts[s] -= 1
        pattern = +pattern
        more = min(int(counts[s]) // n for s, n in pattern.items())
        offset = 0
        for s, n in sorted(pattern.items(), reverse=True):
            counts[s] -= more * n
            plan.append((s, int(used[s]), n, more + 1, sequence, offset))
            used[s] += n * (more + 1)
            offset += s * n
        sequence += more + 1
    return plan


def pack(pieces: DataFrame, length: int = 4096, slices: int = 512) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces with a `length` of 1 to `length` tokens.

    Only the histogram of lengths passes through the driver, at most `length`
    rows.  Pieces are ranked within slices of each length, so a length that
    many pieces share is spread over many tasks.  Repeated rows are packed each.
    """
    keys = ["length", "slice"]
    placed = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)).cast("int"))
    by_slice = placed.groupBy(*keys).agg(F.count("*").alias("n")).transform(written)
    histogram = {int(row["length"]): int(row["n"]) for row in by_slice.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pd.DataFrame(plan_sequences(histogram, length), columns=["length", "rank", "each", "times", "sequence", "offset"])
    by_length = {int(size): part.sort_values("rank")[["rank", "each", "sequence", "offset"]].to_numpy() for size, part in plan.groupby("length")}
    before = by_slice.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("slice")) - F.col("n")).drop("n")
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", "piece")) - 1).join(before, keys)

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(size), 2), np.int64)
        sizes, ranks = size.to_numpy(), rank.to_numpy()
        for s in np.unique(sizes):
            rows, table = np.flatnonzero(sizes == s), by_length[int(s)]
            run = table[np.searchsorted(table[:, 0], ranks[rows], "right") - 1]
            times, turn = np.divmod(ranks[rows] - run[:, 0], run[:, 1])
            out[rows, 0], out[rows, 1] = run[:, 2] + times, run[:, 3] + turn * s
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    put = ranked.withColumn("put", place("length", F.col("rank") + F.col("before")))
    return put.select(*pieces.columns, "put.sequence_id", "put.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their sequence and offset; a null or empty text is its end mark alone."""
    return pack(tokenise(docs, tokenizer_file, length, end_id, with_ids).transform(written), length)
