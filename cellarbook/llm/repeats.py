"""Removal of long byte strings that already stand earlier in the corpus, exactly.

Every string of `length` bytes has an anchor: the leftmost of its short grams
with the smallest hash.  Equal strings have equal anchors, so bringing together
the surroundings of equal anchors brings together all equal strings.  Stretches
whose strings share one anchor are compared whole first; only the different
stretches of an anchor, found where copies begin and end, go through a suffix
array, built by induced sorting, with its permuted common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.llm.tables import written
from cellarbook.llm.text import SpanHash, batched, mix, rows

GRAM = 32
#: Ends each stretch in a shard; no UTF-8 text holds this byte.
END = 0xFF


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, hash, start and end of each stretch whose strings of `length` bytes share an anchor."""
    hashed = SpanHash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashed(at, at + GRAM)
    ranked = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    anchors = (_sliding_min(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    end = np.append(first[1:], len(anchors)) - 1 + length
    return grams[anchors[first]], hashed(first, end), first, end


def _once(anchors: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first of each equal stretch of a text; the others, known to be repeats, as few long spans under keys of their own."""
    first = np.zeros(len(hashes), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    spans = np.array(merged(starts[~first], ends[~first]), np.int64).reshape(-1, 2)
    keys = mix(anchors[:1] + np.arange(len(spans), dtype=np.uint64))
    known = np.repeat([False, True], [np.count_nonzero(first), len(spans)])
    return np.append(anchors[first], keys), np.append(hashes[first], keys), np.append(starts[first], spans[:, 0]), np.append(ends[first], spans[:, 1]), known


class _Buckets:
    """Positions queued for the bucket of their first symbol, in the order of arrival."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, symbols: int) -> None:
        self.text, self.wanted, self.queued = text, wanted, [[] for _ in range(symbols)]

    def induce(self, positions: np.ndarray) -> None:
        """Queue the wanted positions that stand one before these."""
        before = positions[positions > 0] - 1
        before = before[self.wanted[before]]
        if not len(before):
            return
        symbols = self.text[before]
        order = np.argsort(symbols, kind="stable")
        before, symbols = before[order], symbols[order]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        for symbol, part in zip(symbols[np.append(0, cuts)], np.split(before, cuts), strict=True):
            self.queued[symbol].append(part)

    def drain(self, symbol: int) -> np.ndarray:
        """All positions of a bucket in order, each wave inducing the next."""
        done: list[np.ndarray] = []
        while self.queued[symbol]:
            wave = np.concatenate(self.queued[symbol])
            self.queued[symbol] = []
            done.append(wave)
            self.induce(wave)
        return np.concatenate(done) if done else np.zeros(0, np.int64)


def _induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones (`seeds`) in order."""
    large, small = _Buckets(text, ~smaller, symbols), _Buckets(text, smaller, symbols)
    cuts = np.searchsorted(text[seeds], np.arange(symbols + 1))
    larger: list[np.ndarray] = []
    for symbol in range(symbols):
        larger.append(large.drain(symbol))
        large.induce(seeds[cuts[symbol] : cuts[symbol + 1]])
    parts: list[np.ndarray] = []
    for symbol in reversed(range(symbols)):
        below = small.drain(symbol)
        small.induce(larger[symbol][::-1])
        parts += [below[::-1], larger[symbol]]
    return np.concatenate([seeds[:1], *parts[::-1]])


def _order(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of names, by naming ever longer runs from pairs of shorter ones."""
    return _order_runs(names, 1)


def _order_runs(names: np.ndarray, run: int) -> np.ndarray:
    if run >= len(names) or names.max() == len(names) - 1:
        return np.argsort(names, kind="stable")
    behind = np.zeros(len(names), np.int64)
    behind[:-run] = names[run:] + 1
    pairs = names * (int(names.max()) + 2) + behind
    order = np.argsort(pairs, kind="stable")
    renamed = np.empty(len(names), np.int64)
    renamed[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[0]]) != 0)
    return _order_runs(renamed, 2 * run)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start offsets of all suffixes of a byte string in lexicographic order, by induced sorting."""
    text = np.append(data.astype(np.uint16) + np.uint16(1), np.uint16(0))
    n, symbols = len(text), int(text.max()) + 1
    if n == 1:
        return np.zeros(0, np.int64)
    rises = np.append(np.sign(np.diff(text.astype(np.int32))), 1)
    smaller = rises[np.minimum.accumulate(np.where(rises != 0, np.arange(n), n)[::-1])[::-1]] > 0
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    # Sort the substrings between leftmost-smaller suffixes, name them, and order the suffixes by their names.
    rough = _induced(text, smaller, left[np.argsort(text[left], kind="stable")], symbols)
    is_left = np.zeros(n, bool)
    is_left[left] = True
    rough = rough[is_left[rough]]
    number = np.zeros(n, np.int64)
    number[left] = np.arange(len(left))
    ends = np.append(left[1:] + 1, n)
    spans = SpanHash(text)(left, ends)[number[rough]]
    names = np.empty(len(left), np.int64)
    names[number[rough]] = np.cumsum(np.append(False, spans[1:] != spans[:-1]))
    return _induced(text, smaller, left[_order(names)], symbols)[1:]


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, by its place in the text, how far it agrees with the one before it in order, up to `most`."""
    hashed = SpanHash(data)
    before = np.full(len(data), len(data))
    before[suffixes[1:]] = suffixes[:-1]
    agreed, here = np.zeros(len(data), np.int64), np.arange(len(data))
    step = 1 << (most.bit_length() - 1)
    while step:
        fits = np.flatnonzero((np.maximum(here, before) + agreed + step <= len(data)) & (agreed + step <= most))
        a, b = here[fits] + agreed[fits], before[fits] + agreed[fits]
        agreed[fits[hashed(a, a + step) == hashed(b, b + step)]] += step
        step //= 2
    return agreed


def later_copies(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, the offsets of strings of `length` bytes that stand earlier in these parts."""
    data = np.frombuffer(b"".join(p + bytes([END]) for p in parts), np.uint8)
    order = suffix_array(data)
    same = common_prefixes(data, order, length)[order] >= length
    group = np.cumsum(~same)
    first = np.full(int(group[-1]) + 1, len(data))
    np.minimum.at(first, group, order)
    bounds = np.cumsum([0] + [len(p) + 1 for p in parts])
    repeated = np.zeros(len(data), bool)
    repeated[order[order > first[group]]] = True
    found = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        found.append(np.flatnonzero(repeated[start : max(start, end - length)]))
    return found


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Union of half-open spans as maximal runs."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return list(zip(starts[new].tolist(), reach[np.append(new[1:] - 1, len(starts) - 1)].tolist(), strict=True))


def _narrowed(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without the characters that it covers in part."""
    inside = lambda at: at < len(data) and data[at] & 0xC0 == 0x80
    while start < end and inside(start):
        start += 1
    while end > start and inside(end):
        end -= 1
    return start, end


def _shard_copies(length: int, shard_bytes: int):
    """Spans of later copies among stretches sorted by anchor, document and place; an anchor's stretches stay together."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(held: list[dict]) -> Iterator[tuple]:
            for row, offsets in zip(held, later_copies([r["part"] for r in held], length), strict=True):
                for start, end in merged(offsets, offsets + length):
                    yield row["doc_id"], row["start"] + start, row["start"] + end

        def found() -> Iterator[tuple]:
            held, size = [], 0
            for row in rows(batches):
                if size > shard_bytes and row["anchor"] != held[-1]["anchor"]:
                    yield from spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["part"])
            if held:
                yield from spans(held)

        yield from batched(found(), pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))

    return find


def remove_repeats(docs: DataFrame, length: int = 100, shard_bytes: int = 1 << 20, whole_characters: bool = False) -> DataFrame:
    """Removes each byte covered by a string of `length` bytes that also starts earlier.

    Earlier means a smaller `doc_id`, or the same document and an earlier
    start; strings are judged on the input and never cross documents.  Returns
    `doc_id`, `n_bytes`, the `removed` spans as maximal runs, and the `kept`
    bytes; with `whole_characters`, characters of which only a part is covered
    stay, so that `kept` is valid text.  A null text counts as empty.  `doc_id` has to be unique and not
    null; rows without one take no part and stay whole.
    """
    everything = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = everything.where("doc_id is not null")
    digest = texts.where(F.octet_length("text") >= length).select("doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    firsts = digest.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = digest.join(firsts, ["a", "b"]).where("doc_id <> first_id").select("doc_id").transform(written)

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                ids, found = [], []
                for row in batch.slice(at, 128).to_pylist():
                    data = np.frombuffer(row["text"].encode(), np.uint8)
                    if len(data) >= length:
                        found.append(_once(*stretches(data, length)))
                        ids.append(np.full(len(found[-1][0]), row["doc_id"]))
                if found:
                    anchors, hashes, starts, ends, known = map(np.concatenate, zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([anchors.view(np.int64), hashes.view(np.int64), np.concatenate(ids), starts.astype(np.int32), ends.astype(np.int32), known], ["anchor", "hash", "doc_id", "start", "end", "known"])

    parts = texts.join(copies, "doc_id", "left_anti").mapInArrow(anchor, "anchor long, hash long, doc_id long, start int, end int, known boolean")
    by_anchor, by_hash = Window.partitionBy("anchor"), Window.partitionBy("anchor", "hash").orderBy("doc_id", "start")
    ranked = parts.withColumn("turn", F.row_number().over(by_hash)).withColumn("low", F.min("hash").over(by_anchor)).withColumn("high", F.max("hash").over(by_anchor))
    whole = F.col("known") | (F.col("turn") > 1)
    shared = ranked.where(whole | (F.col("low") != F.col("high"))).select("anchor", "doc_id", "start", "end", whole.alias("whole")).transform(written)

    wanted = shared.where("not whole").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "end")).alias("wanted"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = ((w["anchor"], row["doc_id"], w["start"], data[w["start"] : w["end"]]) for row in rows(batches) for data in [row["text"].encode()] for w in row["wanted"])
        yield from batched(taken, pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("part", pa.binary())]))

    pieces = texts.join(wanted, "doc_id").mapInArrow(extract, "anchor long, doc_id long, start int, part binary")
    found = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(_shard_copies(length, shard_bytes), "doc_id long, start long, end long")
    spans = shared.where("whole").select("doc_id", F.col("start").cast("long"), F.col("end").cast("long")).unionByName(found)
    copied = copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("end"))
    cuts = spans.unionByName(copied).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> Iterator[tuple]:
            for row in rows(batches):
                data = row["text"].encode()
                pairs = [(c["start"], len(data) if c["end"] is None else c["end"]) for c in row["cuts"] or ()]
                removed = merged(*np.array(pairs, np.int64).reshape(-1, 2).T)
                if whole_characters:
                    removed = [span for span in (_narrowed(data, *span) for span in removed) if span[0] < span[1]]
                edges = [0, *(x for span in removed for x in span), len(data)]
                yield row["doc_id"], len(data), [{"start": s, "end": e} for s, e in removed], b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))

        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
        yield from batched(done(), schema, 256)

    # The two joins with the texts share one shuffle of them.
    nameless = everything.where("doc_id is null").withColumn("cuts", F.lit(None).cast("array<struct<start:long,end:long>>"))
    return texts.join(cuts, "doc_id", "left").unionByName(nameless).mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
