"""Toxicity by a weighted lexicon of word beginnings, matched with an Aho-Corasick automaton.

Look-alike letters and digits that stand for letters are folded first.  The
lexicon and its weights come from labelled texts; longer entries with lower
weights are exceptions to the shorter ones they extend.  The sum of weights is
taken relative to the length of the text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.tables import written
from cellarbook.llm.text import batched, rows

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs used for letters.
LOOK_ALIKES = str.maketrans("авекмнорстухіјѕԁαορυι" + "013457@", "abekmhopctyxijsdaopui" + "oieasta")
_TO_SPACE = {c: " " for c in range(128) if not chr(c).isalnum()}
_FOLD = _TO_SPACE | LOOK_ALIKES

#: Lengths, with the space before it, of the word beginnings that may enter the lexicon.
BEGINNINGS = (4, 5, 6, 7, 8)


def fold(text: str | None) -> str:
    """Lower case, look-alikes as Latin letters, words between single or more spaces."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by lexicon entry (a space, then the beginning of a word or, with a space behind, all of it) and the final curve."""

    weights: dict[str, float]
    curve: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        found.make_automaton()
        return found


def features(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, float, float]:
    """Weight per word, logarithm of the whole weight, and of the number of words."""
    folded = fold(text)
    best: dict[int, tuple[int, float]] = {}
    for end, (size, weight) in automaton.iter(folded) if len(automaton) else ():
        start = end - size
        if size > best.get(start, (0,))[0]:
            best[start] = (size, weight)
    total, words = sum(w for _, w in best.values() if w > 0), folded.count(" ")
    return 100 * total / (words + 20), math.log1p(total), math.log1p(words)


def _terms(text: str | None) -> set[str]:
    found = set()
    for word in set(fold(text).split()):
        found.add(f" {word} ")
        found.update(f" {word}"[:n] for n in BEGINNINGS if n <= len(word) + 1)
    return found


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 30) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return tuple(w.tolist())


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 12_000, entries: int = 2_000, least_z: float = 6.0) -> ToxicityModel:
    """Learns from `labels` (`doc_id`, `toxic`), at most `most` of them in an order of hashed ids.

    A term enters the lexicon when more toxic texts hold it than chance allows
    (`least_z` standard deviations); at most `entries` terms and as many
    exceptions do.  Rows with a null id or label are left out.  Without toxic
    or without other texts the model scores every text alike.
    """
    sample = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct().orderBy(F.xxhash64("doc_id"), "toxic").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").transform(written)
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return ToxicityModel({}, (0.0, 0.0, 0.0, -4.0 if other else 0.0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        for row in rows(batches):
            seen[row["toxic"]].update(_terms(row["text"]))
        counted = ((term, seen[1][term], seen[0][term]) for term in seen[0].keys() | seen[1].keys())
        yield from batched(counted, pa.schema([("term", pa.string()), ("toxic", pa.int64()), ("other", pa.int64())]))

    terms = texts.mapInArrow(count, "term string, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic + other >= 4").transform(written)
    share = toxic / (toxic + other)
    expected = (F.col("toxic") + F.col("other")) * share
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    scored = terms.select("term", weight.alias("weight"), ((F.col("toxic") - expected) / F.sqrt(expected * (1 - share))).alias("z"))
    weights = {row["term"]: row["weight"] for row in scored.where((F.col("z") >= least_z) & (F.col("weight") > 1)).orderBy(F.desc("z"), "term").limit(entries).collect()}
    extends = F.lit(False)
    for n in BEGINNINGS:
        extends |= F.substring("term", 1, n).isin([t for t in weights if len(t) == n and not t.endswith(" ")])
    exceptions = scored.where("weight < 1").where(extends).orderBy("weight", "term").limit(entries)
    weights = {row["term"]: 0.0 for row in exceptions.collect()} | weights
    model = ToxicityModel(weights)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        measured = ((*features(automaton, row["text"]), row["toxic"]) for row in rows(batches))
        yield from batched(measured, pa.schema([("a", pa.float64()), ("b", pa.float64()), ("c", pa.float64()), ("toxic", pa.int32())]))

    points = texts.mapInArrow(measure, "a double, b double, c double, toxic int").toPandas().to_numpy(dtype=float)
    return ToxicityModel(weights, _fit(points[:, :3], points[:, 3]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher: toxic likelier) of every row; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, (a, b, c, d) = model.automaton(), model.curve

        def scored() -> Iterator[tuple]:
            for row in rows(batches):
                x, y, z = features(automaton, row["text"])
                yield row["doc_id"], 1 / (1 + math.exp(-max(-30.0, min(30.0, a * x + b * y + c * z + d))))

        yield from batched(scored(), pa.schema([("doc_id", pa.int64()), ("score", pa.float64())]))

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
