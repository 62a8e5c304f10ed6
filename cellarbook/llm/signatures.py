"""Ranked lexical search over bit-sliced Bloom signatures.

Documents of similar vocabulary form blocks.  A block keeps a matrix of bits
with a column per document; a term sets a few rows of its documents' columns,
and more rows for each level that its occurrences reach.  The rows of a term,
taken together, tell which documents may hold it and how often at most, never
too few.  Weighted sums of them therefore bound every document's score from
above, and only documents whose bound reaches the tenth best score known are
read again and scored exactly.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched as chunks

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.llm.tables import written
from cellarbook.llm.text import LOWER, SpanHash, mix, rows

#: What separates terms: every ASCII character but letters and digits.
_TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_IN_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_FOLDED = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

#: Occurrences from which on a term sets further rows.
LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 1024])
#: Rows that a term sets at each level.
ROWS = 5
#: A block has at least so many rows for every term and level of a document.
SPARSENESS = 14
#: Bits of a block at most, unless that is under eight documents.
BLOCK_BITS = 2**22

BLOCK = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("height", pa.int64()), ("bits", pa.binary()), ("terms", pa.list_(pa.int64())), ("held", pa.list_(pa.int64()))])


def terms_of(text: str | None) -> list[str]:
    """The terms of a text in order, A-Z lower-cased."""
    return _TERMS.findall((text or "").translate(_FOLDED))


def term_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per term of a text."""
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    edges = np.diff(np.concatenate([[0], _IN_TERM[data], [0]]).astype(np.int8))
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return SpanHash(data)(start, end) if len(start) else np.zeros(0, np.uint64)


def _rows_of(terms: np.ndarray, level: int, height: int) -> np.ndarray:
    """The rows of terms at a level in a block of a height that is a power of two."""
    hashes = mix(terms ^ np.uint64(level))[:, None] * (2 * np.arange(1, ROWS + 1, dtype=np.uint64) + np.uint64(1))
    return (mix(hashes) & np.uint64(height - 1)).astype(np.int64)


def index_signatures(docs: DataFrame) -> DataFrame:
    """Blocks of signatures of all documents that have a term, for `search`; their size is about a third of the text's."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = defaultdict(list)

        def block(height: int) -> pa.RecordBatch:
            held = waiting.pop(height)
            bits = np.zeros((height, len(held)), bool)
            for column, (_, _, places, _) in enumerate(held):
                bits[places, column] = True
            terms, number = np.unique(np.concatenate([terms for *_, terms in held]), return_counts=True)
            values = [doc_id for doc_id, *_ in held], [size for _, size, *_ in held], height, np.packbits(bits, axis=1).tobytes(), terms.view(np.int64), number
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(values, BLOCK, strict=True)], schema=BLOCK)

        for row in rows(batches):
            hashes = term_hashes(row["text"])
            if len(hashes):
                terms, times = np.unique(hashes, return_counts=True)
                reached = [(level, terms[times >= least]) for level, least in enumerate(LEVELS) if least <= times.max()]
                height = 1 << (SPARSENESS * sum(len(part) for _, part in reached) - 1).bit_length()
                places = np.concatenate([_rows_of(part, level, height).ravel() for level, part in reached])
                waiting[height].append((row["doc_id"], len(hashes), places, terms))
                if len(waiting[height]) >= max(8, min(1024, BLOCK_BITS // height)):
                    yield block(height)
        for height in list(waiting):
            yield block(height)

    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    return texts.mapInArrow(index, "doc_ids array<long>, sizes array<long>, height long, bits binary, terms array<long>, held array<long>").transform(written)


class Scorer:
    """Scores of documents for a list of queries, each a list of terms, given the corpus statistics."""

    def __init__(self, queries: list[list[str]], documents: int, words: int, held: dict[int, int]) -> None:
        self.documents, self.words = documents, words
        self.queries = [Counter(query) for query in queries]
        self.terms = sorted(set().union(*self.queries)) if queries else []
        self.hashes = np.array([int(term_hashes(term)[0]) for term in self.terms], np.uint64)
        self.weight = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(key, 0) + 1))) for term, key in zip(self.terms, self.hashes.view(np.int64).tolist(), strict=True)}
        self.times = np.array([[query[term] * self.weight[term] for term in self.terms] for query in self.queries], np.float64).reshape(len(queries), len(self.terms))

    def length(self, size):
        """How much a document of `size` terms damps the occurrences of a term."""
        return 25 + 75 * size * self.documents // self.words

    def exact(self, query: int, counts: Counter, size: int) -> int:
        damping = 8 * self.length(size)
        return sum(times * self.weight[term] * (10**9 * counts[term] // (1000 * counts[term] + damping)) for term, times in self.queries[query].items() if counts[term])

    def bounds(self, block: dict) -> np.ndarray:
        """For each query (row) and document of a block (column) a score that it does not exceed."""
        size, height = len(block["doc_ids"]), block["height"]
        bits = np.frombuffer(block["bits"], np.uint8).reshape(height, -1)
        damping = 8 * self.length(np.array(block["sizes"], np.int64))
        most = np.append(LEVELS[1:] - 1, 2**32)[:, None]
        worth = np.concatenate([np.zeros((1, size)), 10**9 * most // (1000 * most + damping)])
        places = np.arange(len(self.terms))
        there, levels = None, np.zeros((len(self.terms), size), np.uint8)
        for level in range(len(LEVELS)):
            found = np.bitwise_and.reduce(bits[_rows_of(self.hashes[places], level, height)], axis=1)
            there = found if there is None else there & found
            some = there.any(axis=1)
            places, there = places[some], there[some]
            if not len(places):
                break
            levels[places] += np.unpackbits(there, axis=1, count=size)
        used = np.flatnonzero(levels.any(axis=1))
        return self.times[:, used] @ worth[levels[used], np.arange(size)]


def _statistics(index: DataFrame, queries: list[list[str]]) -> tuple[int, int, dict[int, int]]:
    """Number of documents, of their terms, and of the documents that hold each term of the queries."""
    wanted = np.unique(np.array([int(term_hashes(term)[0]) for term in set().union(*queries)], np.uint64).view(np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(wanted), np.int64)
        for row in rows(batches):
            terms, number = np.array(row["terms"]), np.array(row["held"])
            _, mine, theirs = np.intersect1d(wanted, terms, assume_unique=True, return_indices=True)
            held[mine] += number[theirs]
        yield pa.RecordBatch.from_arrays([pa.array(wanted[held > 0]), pa.array(held[held > 0])], ["term", "held"])

    total = index.agg(F.sum(F.size("sizes")).alias("documents"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("words")).first()
    held = index.select("terms", "held").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).collect()
    return total["documents"] or 0, total["words"] or 0, {row["term"]: row["held"] for row in held}


def search(docs: DataFrame, queries: DataFrame, best: int = 10, index: DataFrame | None = None, together: int = 1000) -> DataFrame:
    """The `best` documents for every query: `item_id`, `rank` from 1, `doc_id` and `score`, equal scores by `doc_id`.

    `queries` has `item_id` and `text`; equal rows are one query, and up to
    `together` of them are answered in one pass.  A query or document that is
    null, empty or without terms finds nothing.  Documents without `doc_id` are
    left out; repeated rows are ranked as often.  An `index` of the same
    documents can be passed to use it again.
    """
    index = index_signatures(docs) if index is None else index
    asked = queries.select("item_id", "text").where("text is not null").distinct()
    item = dict(asked.dtypes)["item_id"]
    found = docs.sparkSession.createDataFrame([], f"item_id {item}, rank int, doc_id long, score long")
    for part in chunks(asked.toLocalIterator(), together):
        numbered = docs.sparkSession.createDataFrame([(row["item_id"], query) for query, row in enumerate(part)], f"item_id {item}, query int")
        ranked = _search(docs, index, [terms_of(row["text"]) for row in part], best)
        found = found.unionByName(ranked.join(F.broadcast(numbered), "query").select(*found.columns))
    return found


def _search(docs: DataFrame, index: DataFrame, queries: list[list[str]], best: int) -> DataFrame:
    """`query` (its place in the list), `rank`, `doc_id` and `score` of the best documents."""
    documents, words, held = _statistics(index, queries)
    shared = docs.sparkSession.sparkContext.broadcast(Scorer(queries, documents, max(words, 1), held))

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The documents with the highest bounds of a task."""
        ids, bounds = np.zeros((len(queries), 0), np.int64), np.zeros((len(queries), 0))
        for row in rows(batches):
            new = shared.value.bounds(row)
            bounds = np.concatenate([bounds, new], axis=1)
            ids = np.concatenate([ids, np.broadcast_to(np.array(row["doc_ids"]), new.shape)], axis=1)
            top = np.argsort(-bounds, axis=1, kind="stable")[:, :best]
            ids, bounds = np.take_along_axis(ids, top, 1), np.take_along_axis(bounds, top, 1)
        query, place = np.nonzero(bounds)
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids[query, place]), pa.array(bounds[query, place])], ["query", "doc_id", "bound"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            terms = terms_of(row["text"])
            counts = Counter(terms)
            scores = [shared.value.exact(query, counts, len(terms)) for query in row["queries"]]
            yield pa.RecordBatch.from_arrays([pa.array(row["queries"], pa.int32()), pa.array([row["doc_id"]] * len(scores), pa.int64()), pa.array(scores, pa.int64())], ["query", "doc_id", "score"])

    def scored(pairs: DataFrame) -> DataFrame:
        wanted = pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")).transform(written)
        return docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(score, "query int, doc_id long, score long").where("score > 0")

    order = Window.partitionBy("query")
    first = index.mapInArrow(highest, "query int, doc_id long, bound double").withColumn("place", F.row_number().over(order.orderBy(F.desc("bound"), "doc_id"))).where(F.col("place") <= best)
    reached = defaultdict(list)
    for row in scored(first).collect():  # at most `best` documents for each query asked together
        reached[row["query"]].append(row["score"])
    least = np.array([sorted(reached[query])[-best] if len(reached[query]) >= best else 1 for query in range(len(queries))])

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every document that may reach the scores known."""
        for row in rows(batches):
            query, place = np.nonzero(shared.value.bounds(row) >= least[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(np.array(row["doc_ids"])[place])], ["query", "doc_id"])

    return scored(index.mapInArrow(possible, "query int, doc_id long")).withColumn("rank", F.row_number().over(order.orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= best)
