"""Exact join of documents by the Jaccard similarity of their word n-grams.

Sets of similar size fall into a band.  Within a band at most `H` items can
differ between two similar sets, so when the universe of hashes is cut into
segments that can absorb fewer than `H + 1` differences in all, two similar
sets agree in some segment: wholly, or but for one item where the segment is
also indexed with each single item left out.  How many segments are of which
kind is chosen by what they cost.  A few segments more make sure that the two
sets agree in one that is not empty, so empty segments need no index.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.links import similar_groups
from cellarbook.llm.tables import written
from cellarbook.llm.text import batched, mix, rows, shingles, word_hashes

#: Chance that one item agrees in unrelated sets, as the cost of the segments is reckoned.
AGREEMENT = 0.001
#: Hashes below this, a sixth of all, make up the sketch of a set.
SKETCHED = np.uint64(2**64 // 6)


class SegmentIndex:
    """Bucket keys of sets, such that any two sets with `percent` of their union in common share one."""

    def __init__(self, percent: int, documents: int, growth: float = 1.4) -> None:
        self.percent, self.documents, self.growth = percent, documents, growth
        self.bands = [1]

    def _band(self, number: int) -> tuple[int, int]:
        """Smallest and largest size of the sets that a band compares."""
        while len(self.bands) < number + 2:
            self.bands.append(max(self.bands[-1] + 1, int(self.bands[-1] * self.growth)))
        return self.bands[number], (self.bands[number + 1] - 1) * 100 // self.percent

    def allocation(self, number: int) -> tuple[int, int, int]:
        """How many segments a band has, how many of them forgive one item, and how many may be empty, at the least cost."""
        low, high = self._band(number)
        differ = (100 - self.percent) * (self.bands[number + 1] - 1 + high) // (100 + self.percent)
        size, best = (low + high) / 2, (float("inf"), 1, 0, 0)
        expected = (differ + 1) * math.exp(-low / (differ + 1))
        empty = int(1.2 * expected + 3 * math.sqrt(expected)) if differ else 0
        for forgiving in range((differ + 1) // 2 + 1):
            segments = differ + 1 - forgiving + empty * (2 if forgiving else 1)
            items = size / segments
            written = segments - forgiving + forgiving * (1 + items)
            chance = (segments - forgiving) * AGREEMENT**items + forgiving * (1 + items) * AGREEMENT ** max(items - 1, 0)
            best = min(best, (written + self.documents * chance / 2, segments, forgiving, empty))
            if forgiving > 8 and written > best[0]:
                break
        return best[1:]

    def keys(self, items: np.ndarray) -> np.ndarray:
        """Bucket keys of a sorted set of 64-bit hashes."""
        self._band(0)
        while self.bands[-1] <= len(items):
            self._band(len(self.bands))
        top = bisect_right(self.bands, len(items)) - 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items))])
        out = []
        for band in range(top, -1, -1):
            if self._band(band)[1] < len(items):
                break
            segments, forgiving, empty = self._allocated(band)
            cuts = np.searchsorted(items, (np.arange(1, segments, dtype=np.float64) * (2.0**64 / segments)).astype(np.uint64))
            cuts = np.concatenate([[0], cuts, [len(items)]])
            whole = sums[cuts[1:]] - sums[cuts[:-1]]
            salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
            needed = (np.diff(cuts) > 0) | (np.arange(segments) < forgiving)
            out.append(mix(whole ^ salt)[needed if segments - np.count_nonzero(needed) <= empty else slice(None)])
            if forgiving:
                inside = np.arange(cuts[forgiving])
                segment = np.searchsorted(cuts, inside, "right") - 1
                out.append(mix((whole[segment] - mix(items[inside])) ^ salt[segment]))
        return np.unique(np.concatenate(out))

    def _allocated(self, band: int) -> tuple[int, int, int]:
        held = self.__dict__.setdefault("held", {})
        if band not in held:
            held[band] = self.allocation(band)
        return held[band]


def set_id(items: np.ndarray) -> int | None:
    """One 64-bit integer for a set of hashes; None for the empty set."""
    return int(mix(np.sum(mix(items ^ np.uint64(len(items)))).reshape(1)).view(np.int64)[0]) if len(items) else None


def jaccard_join(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Size of each document's set of `width`-word shingles and the smallest `doc_id` reachable by links.

    Two documents link when their shingle sets have at least `percent` of their
    union in common; A-Z is lower-cased.  A text of fewer words counts as one
    shingle; a null or empty one has none and links with nothing.  Repeated
    rows are returned as often; a null `doc_id` keeps its row, and its
    component is that of its text's other rows, if any.
    """
    documents = docs.count()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measured = ((row["doc_id"], len(items), set_id(items), items[: np.searchsorted(items, SKETCHED)].view(np.int64)) for row in rows(batches) for items in [shingles(word_hashes(row["text"] or ""), width)])
        yield from batched(measured, pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("items", pa.list_(pa.int64()))]), 512)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, seen = SegmentIndex(percent, documents), set()
        for row in rows(batches):
            items = shingles(word_hashes(row["text"] or ""), width)
            node = set_id(items)
            if node is not None and node not in seen:  # one copy in a task is enough to index
                seen.add(node)
                keys = segments.keys(items).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), node))], ["bucket", "node"])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((set_id(items), len(items), items.view(np.int64)) for row in rows(batches) if len(items := shingles(word_hashes(row["text"] or ""), width)))
        yield from batched(found, pa.schema([("node", pa.int64()), ("n", pa.int64()), ("items", pa.list_(pa.int64()))]), 512)

    texts = docs.select("doc_id", "text")
    measured = texts.mapInArrow(measure, "doc_id long, n_shingles long, node long, items array<long>").transform(written)
    firsts = measured.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))

    def sets_of(nodes: DataFrame) -> DataFrame:
        wanted = firsts.join(nodes, "node").select(F.col("first_id").alias("doc_id"))
        return texts.join(wanted, "doc_id", "left_semi").mapInArrow(expand, "node long, n long, items array<long>")

    sketches = measured.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("node", F.col("n_shingles").alias("n"), "items")
    groups = similar_groups(texts.mapInArrow(index, "bucket long, node long"), sets_of, percent, sketches)
    rooted = firsts.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(least, "root").select("node", "component_id")
    return measured.join(classes, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
