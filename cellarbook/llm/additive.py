"""Text quality by an additive model of lookup tables.

Boosting visits one feature after the other, again and again.  Each visit fits
a shallow tree to what is still unexplained and adds its leaves to the
feature's table of bins; afterwards pairs of features get tables of their own.
A text is scored by looking its bins up and adding: the tables show what each
statistic contributes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.tables import written
from cellarbook.llm.text import LOWER, SpanHash, batched, mix, rows, word_bounds

#: What is measured of a text, in the order of `text_statistics`.
STATISTICS = ("log words", "bytes per word", "capitals among letters", "digits", "punctuation per word", "other signs per word", "log words per line",
              "different words", "words like the one before", "repeated word triples", "share of the most frequent word")

_CAPITALS, _SMALL, _DIGITS, _MARKS = (np.isin(np.arange(256), list(chars)) for chars in (bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b".,;:!?'\"()-"))
_SIGNS = np.array([32 < b < 127 for b in range(256)]) & ~_CAPITALS & ~_SMALL & ~_DIGITS & ~_MARKS


def text_statistics(text: str | None) -> np.ndarray:
    """The statistics of a text; all zero if it has no words."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    start, end = word_bounds(data)
    n = len(start)
    if not n:
        return np.zeros(len(STATISTICS))
    bytes_of = np.bincount(data, minlength=256)
    capitals, small, digits, marks, signs = (int(bytes_of[kind].sum()) for kind in (_CAPITALS, _SMALL, _DIGITS, _MARKS, _SIGNS))
    words = SpanHash(LOWER[data])(start, end)
    times = np.unique(words, return_counts=True)[1]
    triples = mix(mix(words[:-2]) + words[1:-1]) + words[2:]
    return np.array([
        np.log(n), (end - start).mean(), capitals / max(1, capitals + small), digits / len(data), marks / n, signs / n, np.log(n / (1 + bytes_of[10])),
        len(times) / n, np.mean(words[1:] == words[:-1]) if n > 1 else 0.0, 1 - len(np.unique(triples)) / len(triples) if n > 2 else 0.0, times.max() / n,
    ])


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the cut that separates bins best; place 0 is no cut."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g**2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1) - g[-1] ** 2 / (w[-1] + 1)
    at = int(np.argmax(gain[:-1])) if len(gain) > 1 else 0
    return (float(gain[at]), at + 1) if len(gain) > 1 and gain[at] > 1e-9 else (0.0, 0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """The value of every bin in a tree of at most `leaves` leaves over ordered bins."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        cuts = [(*_best_cut(gradient[a:b], weight[a:b]), k) for k, (a, b) in enumerate(parts)]
        gain, at, k = max(cuts)
        if not at:
            break
        a, b = parts[k]
        parts[k : k + 1] = [(a, a + at), (a + at, b)]
    return np.concatenate([np.full(b - a, gradient[a:b].sum() / (weight[a:b].sum() + 1)) for a, b in parts])


def quadrant_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and bin values of the tree that cuts the rows of a table once and then each part's columns."""
    best = (0.0, np.zeros(gradient.shape))
    score = lambda part: gradient[part].sum() ** 2 / (weight[part].sum() + 1)
    for row in range(1, len(gradient)):
        gain, values = -score(slice(None)), np.zeros(gradient.shape)
        for part in (slice(0, row), slice(row, None)):
            g, w = gradient[part].sum(axis=0), weight[part].sum(axis=0)
            gain += score(part) + _best_cut(g, w)[0]
            values[part] = shallow_tree(g, w, 2)
        if gain > best[0]:
            best = (gain, values)
    return best


@dataclass
class AdditiveModel:
    """Bin edges of each feature, a table of log odds for each, and tables for pairs of features."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    coarse: int = 8

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, values.T, strict=True)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(values)
        total = np.full(len(values), self.base)
        for feature, table in enumerate(self.tables):
            total += table[bins[:, feature]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a] // self.coarse, bins[:, b] // self.coarse]
        return 1 / (1 + np.exp(-total))


def fit_additive(values: np.ndarray, labels: np.ndarray, bins: int = 64, rounds: int = 150, rate: float = 0.1, pairs: int = 6) -> AdditiveModel:
    """Fits the tables to labels 0 and 1, first those of single features, then those of the `pairs` that explain most of the rest.

    Without rows every score is 0.5; with one label only, it is near that.
    """
    edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.zeros(0) for column in values.T]
    model = AdditiveModel(edges, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))))
    model.tables = [np.zeros(len(cuts) + 1) for cuts in edges]
    if not len(labels):
        return model
    places = model.bins(values)
    total = np.full(len(labels), model.base)

    def unexplained(at: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return np.bincount(at, labels - chance, size).reshape(shape), np.bincount(at, chance * (1 - chance), size).reshape(shape)

    for _ in range(rounds):
        for feature, table in enumerate(model.tables):
            step = rate * shallow_tree(*unexplained(places[:, feature], table.shape))
            table += step
            total += step[places[:, feature]]
    side = (bins - 1) // model.coarse + 1
    cells = {(a, b): places[:, a] // model.coarse * side + places[:, b] // model.coarse for a, b in combinations(range(len(edges)), 2)}
    gains = {pair: quadrant_tree(*unexplained(at, (side, side)))[0] for pair, at in cells.items()}
    model.pairs = {pair: np.zeros((side, side)) for pair in sorted(gains, key=gains.get, reverse=True)[:pairs]}
    for _ in range(rounds):
        for pair, table in model.pairs.items():
            step = rate * quadrant_tree(*unexplained(cells[pair], table.shape))[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 12_000) -> AdditiveModel:
    """Fits a model to the texts whose `quality` is 0 or 1 in `labels`.

    At most `most` labelled documents are used, chosen by their hashed ids; only
    their statistics pass through the driver.
    """
    chosen = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).transform(written)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batched(((row["doc_id"], row["quality"], text_statistics(row["text"])) for row in rows(batches)), pa.schema([("doc_id", pa.int64()), ("quality", pa.int32()), ("statistics", pa.list_(pa.float64()))]))

    measured = docs.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(measure, "doc_id long, quality int, statistics array<double>").toPandas().sort_values("doc_id")
    values = np.array(measured["statistics"].tolist()).reshape(len(measured), len(STATISTICS))
    return fit_additive(values, measured["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """`doc_id` and the quality `score` from 0 to 1 of every document.

    A null or empty text has no words and gets the score of that; rows without
    `doc_id` and repeated rows are scored alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                values = np.stack([text_statistics(text) for text in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(shared.value.score(values))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
