"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from cellarbook.llm.signatures import search


def score_all(docs, queries, best=10):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    terms = [(i, Counter(split(text)), len(split(text))) for i, text in docs if i is not None and split(text)]
    n_docs, n_terms = len(terms), sum(n for *_, n in terms)
    held = Counter(term for _, counts, _ in terms for term in counts)
    found = []
    for item, text in sorted(set(queries)):
        scores = []
        for i, counts, n in terms:
            damping = 8 * (25 + 75 * n * n_docs // n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + damping)) for t in split(text))
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return found


@pytest.mark.parametrize("together", [3, 1000])
def test_search_matches_scoring_every_document(spark, together):
    # Made-up texts with very frequent and rare terms, copies, very long and empty ones.
    random = np.random.default_rng(5)
    vocabulary = [f"{'aéb'[k % 3]}{k}" for k in range(900)]
    pick = lambda size: " ".join(vocabulary[k] for k in np.minimum(random.zipf(1.3, size) - 1, 899))
    texts = [pick(random.integers(1, 120)) for _ in range(700)] + [None, "", "--- !", "A0", "a0, A0; a0\ta0", pick(40_000)]
    texts += [texts[3]] * 15
    docs = [*enumerate(texts), (None, "a0 b2"), (5, texts[5])]
    queries = [(1, pick(30)), (2, texts[3]), (3, "b899 nowhere"), (4, "nowhere"), (5, ""), (6, "a0 a0 é1"), (7, texts[40] + " ... " + texts[41].upper()), (1, "É1")]
    frame = spark.createDataFrame([(*doc, "x") for doc in docs], "doc_id long, text string, query string").repartition(5)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    found = sorted(map(tuple, search(frame, asked.union(spark.createDataFrame([(8, None)], asked.schema)), together=together).collect()))
    assert found == sorted(score_all(docs, queries))


def test_no_documents_or_queries(spark):
    docs, queries = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.where("false"), queries).count() == 0
    assert search(docs, queries.where("false")).count() == 0
