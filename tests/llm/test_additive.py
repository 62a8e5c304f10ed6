"""The additive quality model: what its tables can learn, and held-out accuracy."""

import os

import numpy as np

from cellarbook.llm import jobs
from cellarbook.llm.additive import STATISTICS, fit_additive, learn_quality, score_quality, text_statistics


def test_tables_learn_single_features_and_pairs():
    random = np.random.default_rng(0)
    values = random.random((4000, 4))
    single = (np.abs(values[:, 0] - 0.5) < 0.2).astype(float)
    assert ((fit_additive(values, single).score(values) > 0.5) == single).mean() > 0.97
    crossed = ((values[:, 1] > 0.5) ^ (values[:, 2] > 0.5)).astype(float)
    model = fit_additive(values, crossed)
    assert (1, 2) in model.pairs and ((model.score(values) > 0.5) == crossed).mean() > 0.95
    assert ((fit_additive(values, crossed, pairs=0).score(values) > 0.5) == crossed).mean() < 0.7


def test_a_score_is_the_sum_of_its_bins():
    random = np.random.default_rng(1)
    values, labels = random.random((300, 3)).round(2), random.integers(0, 2, 300).astype(float)
    model = fit_additive(values, labels, rounds=20)
    for row, score in zip(values, model.score(values), strict=True):
        bins = [sum(edge <= value for edge in edges) for edges, value in zip(model.edges, row, strict=True)]
        total = model.base + sum(table[b] for table, b in zip(model.tables, bins, strict=True)) + sum(t[bins[a] // 8, bins[b] // 8] for (a, b), t in model.pairs.items())
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_statistics_of_a_text():
    found = dict(zip(STATISTICS, text_statistics("One one ONE two\n#9 # é"), strict=True))
    assert np.isclose(found["log words"], np.log(7)) and np.isclose(found["capitals among letters"], 4 / 12) and np.isclose(found["different words"], 5 / 7)
    assert np.isclose(found["words like the one before"], 2 / 6) and np.isclose(found["other signs per word"], 2 / 7) and np.isclose(found["digits"], 1 / 23)
    assert not text_statistics(None).any() and not text_statistics(" \n").any() and np.isfinite(text_statistics("x")).all()


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = jobs.quality_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.97 and (scored.predicted[scored.quality == 0] == 0).mean() > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "x " * 100_000, 0), (3, "x " * 100_000, 0), (None, "a b", 0)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (3, 7), (3, 1), (3, 1), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("false")):
        scored = score_quality(docs, learn_quality(docs, known)).collect()
        assert len(scored) == 5 and all(0 <= r["score"] <= 1 for r in scored)
        assert len({r["score"] for r in scored if r["doc_id"] == 3}) == 1
    assert score_quality(docs.where("false"), learn_quality(docs, labels)).count() == 0
