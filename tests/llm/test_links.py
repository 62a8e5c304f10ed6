"""Which sets are fetched and sent on to find groups of similar ones."""

from pyspark.sql import functions as F

from cellarbook.llm import paragraphs
from cellarbook.llm.links import similar_groups


def test_compared_pairs_are_not_fetched_again(spark):
    items = {1: range(10), 2: range(100, 110), 3: range(200, 210), 4: range(300, 320), 5: range(301, 321)}
    sets = spark.createDataFrame([(node, len(held), list(held)) for node, held in items.items()], "node long, n long, items array<long>")
    entries = spark.createDataFrame([(7, 1), (7, 2), (8, 3), (8, 4), (8, 5)], "bucket long, node long")
    fetched = []

    def sets_of(nodes):
        fetched.append(sorted(r["node"] for r in nodes.collect()))
        return sets.join(nodes, "node", "left_semi")

    groups = {r["node"]: r["root"] for r in similar_groups(entries, sets_of, 80, sets).collect()}
    assert groups == {4: 4, 5: 4}
    assert fetched == [[], [4, 5]]
    fetched.clear()
    assert {r["node"]: r["root"] for r in similar_groups(entries, sets_of, 80).collect()} == groups
    assert fetched == [[1, 2, 3, 4, 5]]


def test_only_wanted_paragraphs_leave_a_text(spark, monkeypatch):
    text = "\n".join(" ".join(f"w{line}x{k}" for k in range(35)) + "." for line in range(12))
    docs = spark.createDataFrame([(1, text), (2, text.upper())], "doc_id long, text string")
    sent = []

    def groups(entries, sets_of, percent):
        nodes = entries.select("node").distinct().orderBy("node").limit(2)
        found = sets_of(nodes)
        sent.append((found._jdf.queryExecution().optimizedPlan().nodeName(), {r["node"] for r in nodes.collect()}, [r["node"] for r in found.collect()]))
        return similar_groups(entries, sets_of, percent)

    monkeypatch.setattr(paragraphs, "similar_groups", groups)
    left = paragraphs.remove_repeated_paragraphs(docs).select("doc_id", F.length("text").alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in left} == {1: len(text), 2: 0}
    [(last_step, wanted, found)] = sent
    assert last_step == "MapInArrow" and len(found) == 2 and set(found) == wanted
