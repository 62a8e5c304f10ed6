"""Removal of near-repeated paragraphs by MinHash banding and exact verification.

A paragraph is a run of whole sentences of some 30 words.  Where one begins is
decided by the first words of its sentence, so a passage that stands in two
texts falls into the same paragraphs in both, whatever stands around it.  Longer
sentences, and text without punctuation, are cut into clauses in the same way:
before pairs of words whose hash says so.  All that follows treats clauses as
sentences.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.links import similar_groups
from cellarbook.llm.tables import written
from cellarbook.llm.text import LOWER, SpanHash, batched, mix, rows, word_bounds

#: So many paragraphs a task remembers at once, to band copies only once.
REMEMBERED = 2**20
#: Bytes that end a sentence.
IS_STOP = np.isin(np.arange(256), list(b".?!"))

#: Paragraphs, and lines as rows without `last`: their number is `first` and their hash `node`.
SIGNED = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("node", pa.int64()), ("buckets", pa.list_(pa.int64()))])


def tune_bands(percent: int, hashes: int, recall: float) -> tuple[int, int]:
    """Bands and rows per band: the longest bands by which a pair of similarity `percent` still meets with probability `recall`."""
    chance = lambda width: 1 - (1 - (percent / 100) ** width) ** (hashes // width)
    width = max((w for w in range(1, hashes + 1) if chance(w) >= recall), default=1)
    return hashes // width, width


def sentence_starts(data: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of a lower-cased text, numbers of those that begin a sentence, and which of these are chosen to begin a paragraph.

    Sentences begin with the first word, and behind a line break, full stop,
    question or exclamation mark.  In those of over `size` words every eighth pair
    of words, on average, begins another one.  Chosen are the beginnings of such
    long sentences (2) and a third of all others, by their first two words (1).
    """
    words = SpanHash(data)(start, end)
    if not len(words):
        return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = mix(words + mix(np.append(words[1:], words[-1:])))
    new = np.ones(len(words) + 1, bool)
    new[1:] = IS_STOP[data[end - 1]]
    new[np.searchsorted(start, np.flatnonzero(data == ord("\n")))] = True  # the next word, or the place behind the last
    new[-1] = True
    bounds = np.flatnonzero(new)
    new, sizes = new[:-1], bounds[1:] - bounds[:-1]
    long = np.repeat(sizes > size, sizes)
    starts = np.flatnonzero(new | long & (pairs >> np.uint64(61) == 0))
    return words, starts, np.where(new & long, 2, pairs % np.uint64(3) == 0)[starts]


def paragraph_bounds(starts: np.ndarray, chosen: np.ndarray, n: int, size: int) -> list[tuple[int, int]]:
    """First sentence of each paragraph and the one behind its last, so that every sentence is in one.

    A paragraph has at least `size` words, if the text has.  It begins at a
    `chosen` sentence or where the last one ends, and two never share so much
    that they would count as alike.  Where the last one began only just before a
    sentence with a 2 in `chosen`, the few words between go to the one before it.
    """
    starts, chosen = starts.tolist(), chosen.tolist()
    ends = [*starts[1:], n]
    bounds: list[tuple[int, int]] = []
    before, until = 0, 0  # words of the last paragraph
    for k, at in enumerate(starts):
        if at < until and not chosen[k]:
            continue
        if at < until and 4 * (at - before) < max(until - before, size):
            if len(bounds) < 2 or chosen[k] < 2:
                continue
            bounds.pop()
            bounds[-1] = bounds[-1][0], max(bounds[-1][1], k)
            before, until = starts[bounds[-1][0]], ends[bounds[-1][1] - 1]
        last = bisect_left(ends, at + size)
        if last == len(ends):  # too little is left
            if until == n:
                break
            first = max(0, bisect_right(starts, n - size) - 1)
            if bounds and 4 * (until - starts[first]) > 3 * (n - starts[first]):
                bounds[-1] = bounds[-1][0], len(ends)
            else:
                bounds.append((first, len(ends)))
            break
        bounds.append((k, last + 1))
        before, until = at, ends[last]
    return bounds


def paragraph_shingles(text: str | None, width: int, size: int, lines: bool = False) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """The sentences of each paragraph, where the shingles of each begin, all their hashes, and the `line_hashes` if asked for."""
    data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    start, end = word_bounds(data)
    if len(start) < width:
        return [], np.zeros(0, np.int64), np.zeros(0, np.uint64), []
    words, starts, chosen = sentence_starts(data, start, end, size)
    bounds = paragraph_bounds(starts, chosen, len(words), size)
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mix(runs) + words[k : len(words) - width + 1 + k]
    runs, firsts = mix(runs), [*starts.tolist(), len(words)]
    parts = [runs[firsts[first] : max(firsts[last] - width + 1, firsts[first] + 1)] for first, last in bounds]
    sizes = np.array([len(part) for part in parts])
    return bounds, np.cumsum(sizes) - sizes, np.concatenate(parts), line_hashes(data, start, words, width) if lines else []


def line_hashes(data: np.ndarray, start: np.ndarray, words: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Number, from 0, and hash of each line of at least `width` words, given where a text's words start and their hashes."""
    line = np.searchsorted(np.flatnonzero(data == ord("\n")), start)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    sizes = np.diff(first, append=len(start))
    place = (np.arange(len(start)) - np.repeat(first, sizes)).astype(np.uint64)
    whole = np.add.reduceat(mix(words ^ mix(place)), first).view(np.int64)
    return list(zip(line[first][sizes >= width].tolist(), whole[sizes >= width].tolist(), strict=True))


def band_keys(items: np.ndarray, bounds: np.ndarray, bands: int, width: int) -> np.ndarray:
    """For each set of hashes that begins at `bounds` a row of bucket keys, one per band of least hashes under `width` orders."""
    turns = mix(np.arange(1, bands * width + 1, dtype=np.uint64))[:, None]
    slices = np.array_split(turns, min(len(turns), 1 + len(items) * len(turns) // 2**20))
    least = np.concatenate([np.minimum.reduceat(items * (turn | np.uint64(1)) ^ turn, bounds, axis=1) for turn in slices])
    keys = np.arange(bands, dtype=np.uint64)[:, None]
    for column in least.reshape(width, bands, len(bounds)):
        keys = mix(keys) + column
    return mix(keys).T


def repeated_lines(lines: DataFrame) -> DataFrame:
    """`doc_id` and the numbers of its lines that stand earlier in the same words (`common`), given `doc_id`, `line` and `hash`."""
    firsts = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("place"), F.count("*").alias("n")).where("n > 1")
    return lines.join(firsts, "hash").where(F.struct("doc_id", "line") != F.col("place")).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("common"))


def remove_repeated_paragraphs(docs: DataFrame, percent: int = 80, width: int = 5, size: int = 30, hashes: int = 48, recall: float = 0.995) -> DataFrame:
    """Takes out each paragraph that resembles an earlier one, in the order of `doc_id` and place.

    Paragraphs are runs of whole sentences with at least `size` words; a
    shorter text is one, and a few words left at the end belong to the last.  Two are alike when their sets of `width`-word shingles
    share `percent` of their union; of each group connected by likeness the
    first stays.  Returns `doc_id`, `n_sentences`, the `removed` sentence numbers
    from 0, `n_bytes`, `n_removed` bytes taken out, the `text` left, and as
    `common` the lines that stand earlier too, which only go with a paragraph.

    A null or empty text has no paragraphs and stays as it is.  `doc_id` has to
    be unique; rows without one stay as they are.
    """
    bands, rows_each = tune_bands(percent, hashes, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def signed() -> Iterator[tuple]:
            seen: set[int] = set()
            for row in rows(batches):
                paragraphs, bounds, items, lines = paragraph_shingles(row["text"], width, size, lines=True)
                if paragraphs:
                    nodes = np.add.reduceat(mix(items), bounds).view(np.int64).tolist()
                    if len(seen) > REMEMBERED:
                        seen.clear()
                    new = np.array([node not in seen and not seen.add(node) for node in nodes])
                    sizes, buckets = np.diff(bounds, append=len(items)), [None] * len(nodes)
                    if new.any():
                        keys = band_keys(items[np.repeat(new, sizes)], np.cumsum(sizes[new]) - sizes[new], bands, rows_each)
                        for at, key in zip(np.flatnonzero(new), keys.view(np.int64), strict=True):
                            buckets[at] = key
                    yield from zip([row["doc_id"]] * len(nodes), *zip(*paragraphs, strict=True), nodes, buckets, strict=True)
                    yield from ((row["doc_id"], line, None, whole, None) for line, whole in lines)

        yield from batched(signed(), SIGNED)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def expanded() -> Iterator[tuple]:
            for row in rows(batches):
                _, bounds, items, _ = paragraph_shingles(row["text"], width, size)
                if len(bounds):
                    nodes, ends = np.add.reduceat(mix(items), bounds).view(np.int64).tolist(), np.append(bounds[1:], len(items))
                    places = dict(zip(nodes, zip(bounds, ends, strict=True), strict=True))
                    for node in places.keys() & set(row["nodes"]):
                        found = np.sort(items[slice(*places[node])])
                        found = found[np.append(True, found[1:] != found[:-1])]
                        yield node, len(found), found.view(np.int64)

        yield from batched(expanded(), pa.schema([("node", pa.int64()), ("n", pa.int64()), ("items", pa.list_(pa.int64()))]))

    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    signed = named.mapInArrow(sign, "doc_id long, first int, last int, node long, buckets array<long>").transform(written)
    places = signed.where("last is not null").select("doc_id", "first", "last", "node")
    lines = signed.where("last is null").select("doc_id", F.col("first").alias("line"), F.col("node").alias("hash"))
    firsts = places.groupBy("node").agg(F.min(F.struct("doc_id", "first")).alias("place"), F.count("*").alias("n"))
    entries = signed.where("buckets is not null").select("node", F.explode("buckets").alias("bucket"))

    def sets_of(nodes: DataFrame) -> DataFrame:
        wanted = firsts.join(nodes, "node").groupBy("place.doc_id").agg(F.collect_list("node").alias("nodes"))
        return texts.join(wanted, "doc_id").select("text", "nodes").mapInArrow(expand, "node long, n long, items array<long>")

    groups = similar_groups(entries, sets_of, percent)
    rooted = firsts.join(groups, "node", "left").withColumn("linked", F.col("root").isNotNull()).withColumn("root", F.coalesce("root", "node")).where("linked or n > 1")
    keep = rooted.groupBy("root").agg(F.min("place").alias("keep"))
    repeated = places.join(rooted.join(keep, "root").select("node", "keep"), "node").where(F.struct("doc_id", "first") != F.col("keep"))
    cuts = repeated.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", F.col("last") - 1))))).alias("removed")).transform(written)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> Iterator[tuple]:
            for row in rows(batches):
                data = (row["text"] or "").encode()
                if row["removed"] is None and row["n_sentences"] is not None:  # nothing to look for
                    yield row["doc_id"], row["n_sentences"], [], len(data), 0, row["text"], row["common"] or []
                    continue
                array = LOWER[np.frombuffer(data, np.uint8)]
                start, end = word_bounds(array)
                sentences = start[sentence_starts(array, start, end, size)[1]].tolist()
                removed, ends = row["removed"] or [], [*sentences[1:], len(data)]
                kept, at = [], 0
                for k in removed:
                    kept.append(data[at : sentences[k]])
                    at = ends[k]
                left = b"".join([*kept, data[at:]])
                yield row["doc_id"], len(sentences), removed, len(data), len(data) - len(left), left.decode(), row["common"] or []

        yield from batched(done(), pa.schema([("doc_id", pa.int64()), ("n_sentences", pa.int64()), ("removed", pa.list_(pa.int32())), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string()), ("common", pa.list_(pa.int32()))]), 256)

    sentences = places.groupBy("doc_id").agg(F.max("last").alias("n_sentences"))
    marked = texts.join(sentences, "doc_id", "left").join(cuts, "doc_id", "left").join(repeated_lines(lines), "doc_id", "left")
    return marked.mapInArrow(cut, "doc_id long, n_sentences long, removed array<int>, n_bytes long, n_removed long, text string, common array<int>")
