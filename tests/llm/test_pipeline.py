"""The stages of the corpus pipeline on odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, copies string, of string, `left` int, row string, count int"


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up rows: good texts, a near copy, a row given twice, null and empty texts, rows without an id, and columns named like inner ones.
    say = lambda seed: " ".join(f"word{(seed * 7919 + k * k * 31) % 9973}" for k in range(120))
    rows = [(i, say(i)) for i in range(12)] + [(3, say(3)), (20, say(5) + " end"), (21, None), (22, ""), (None, say(99)), (None, None), (23, say(1)[:400] + " " + say(77))]
    return spark.createDataFrame([(i, t, "en", None if i == 4 else "s", len(t or ""), "k", "c", "o", 1, "r", 2) for i, t in rows], SCHEMA).repartition(3)


def _ids(docs):
    return sorted((r["doc_id"] for r in docs.select("doc_id").collect()), key=lambda i: (i is None, i or 0))


def test_stages_keep_columns_and_treat_odd_rows_as_stated(spark, odd):
    good = corpus_pipeline.keep_good(spark, odd, "")
    assert good.dtypes == odd.dtypes and _ids(good) == [0, 1, 2, 3, 3, *range(4, 12), 20, 23, None, None]
    single = corpus_pipeline.keep_one_of_each(spark, odd, "")
    assert single.dtypes == odd.dtypes and _ids(single) == [*range(12), 21, 22, 23, None, None]
    cut = corpus_pipeline.cut_repeats(spark, odd, "")
    assert cut.dtypes == odd.dtypes and _ids(cut) == [*range(12), 20, 23, None, None]
    by_id = {r["doc_id"]: r for r in cut.where("doc_id is not null").collect()}
    before = {r["doc_id"]: r["text"] for r in odd.collect()}
    assert by_id[3]["text"] == before[3] and by_id[20]["text"] == " end" and by_id[23]["n_chars"] == len(by_id[23]["text"]) < len(before[23]) - 300
    mixed = corpus_pipeline.mix(spark, odd, "")
    assert mixed.dtypes == odd.dtypes and set(_ids(mixed)) <= set(_ids(odd)) and mixed.count() > 12
    packed = corpus_pipeline.pack(spark, odd, "")
    assert packed.where("piece = 0").count() == odd.count()


def test_stages_take_an_empty_table(spark, odd):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.where(F.lit(False)), "").count() == 0
