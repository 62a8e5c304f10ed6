"""Periodic runs against a search of every lag."""

import random

from cellarbook.llm import jobs
from cellarbook.llm.periods import find_periodic_runs, periodic_runs


def every_lag(words, exponent=4, shortest=6):
    found = {}
    for lag in range(1, len(words) // exponent + 1):
        at = lag
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - lag]:
                at += 1
            if at - first + lag >= max(shortest, exponent * lag):
                found.setdefault((first - lag, at - first + lag), lag)  # the smallest lag comes first
            at += 1
    return sorted(((*stretch, lag) for stretch, lag in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_match_a_search_of_every_lag():
    chance = random.Random(7)
    for _ in range(3000):
        words = []
        for _ in range(chance.randint(0, 6)):
            words += [chance.choice("abcd"[: chance.randint(1, 4)]) for _ in range(chance.randint(1, 7))] * chance.randint(1, 7)
            del words[len(words) - chance.randint(0, min(2, len(words))) :]
        assert periodic_runs(words) == every_lag(words), words


def test_a_long_text_of_one_word_is_one_run():
    assert periodic_runs(["so"] * 100_000) == [(0, 100_000, 1)]
    assert periodic_runs(["so", "up", "on"] * 30_000) == [(0, 90_000, 3)]


def test_documents_with_runs(spark):
    texts = [None, "", " \t\n", "one", "x " * 6, "x " * 5, "a b\ta b\na b  a b c", "q a a a a a a b b b b b b", "É é É é É é É é", "a b a b a b a b"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "z " * 9, 1), (3, "one", 1)], "doc_id long, text string, runs int")
    found = find_periodic_runs(docs).collect()
    assert len(found) == 12
    by_id = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["text"]) for r in found}
    assert by_id[0] == by_id[1] == by_id[2] == ([], "") and by_id[3] == ([], "one")
    assert by_id[4] == ([(0, 6, 1)], "x") and by_id[5] == ([], "x x x x x") and by_id[6] == ([(0, 8, 2)], "a b c")
    assert by_id[7] == ([(1, 6, 1), (7, 6, 1)], "q a b") and by_id[8] == ([(0, 8, 2)], "É é") and by_id[None][1] == "z"
    digests = {r["doc_id"]: r for r in jobs.periodic_digests(docs).collect()}
    assert (digests[7]["n_runs"], digests[7]["start"], digests[7]["length"], digests[7]["period"], digests[7]["exponent_milli"]) == (2, 1, 6, 1, 6000)
    assert digests[0]["start"] is None and digests[0]["n_runs"] == 0 and digests[0]["runs_sha256"] == digests[5]["runs_sha256"]
    assert find_periodic_runs(docs.where("false")).count() == 0
