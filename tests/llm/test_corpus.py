"""Corpus operators against brute-force versions, on small tables with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellarbook.llm import jobs
from cellarbook.llm.jaccard import jaccard_join
from cellarbook.llm.licences import PHRASES, scan_licences
from cellarbook.llm.mixing import capped_targets, mix_sources, repeat_documents
from cellarbook.llm.neighbours import Floors, Forest, nearest
from cellarbook.llm.packing import WordTokenizer, pack_documents
from cellarbook.llm.paragraphs import paragraph_bounds, paragraph_shingles, remove_repeated_paragraphs
from cellarbook.llm.pieces import PieceCounter, count_pieces
from cellarbook.llm.quality import quality_rules
from cellarbook.llm.repeats import remove_repeats, suffix_array
from cellarbook.llm.toxicity import learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string, node string, root string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: null, empty, one word, copies, near copies, repeats within a text, a very long one, columns with clashing names."""
    words = [f"w{i * i % 97}x{i % 13}" for i in range(400)]
    base, other = " ".join(words[:150]), " ".join(words[200:330])
    near = " ".join([*words[:60], "changed", *words[61:150]])
    texts = [None, "", " \n\t ", "one", base, base, near, other + "\n" + base, f"{other}\nReleased under the MIT License.", "ab " * 90, "É è " * 70 + "a\x1cb \x1f c\x85d\u2003e<|endoftext|>f",
             "Apache License, mit LICENSE; GNU general public license", " ".join(f"z{i}" for i in range(9000)), "one", f"{base}\n{base}"]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_licence_phrases_match_a_plain_search(docs):
    found = {r["doc_id"]: r for r in scan_licences(docs).collect()}
    for i, text in _texts(docs).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        at = [k for p in PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        r = found[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(at), min(at, default=None), max(at, default=None))
    assert found[8]["labels"] == "mit" and found[11]["base_labels"] == "apache,gpl,mit"


def test_piece_counts_match_greedy_cutting(docs):
    vocabulary = [b"ab", b"abc", b"bcd", b"abcde", b" w", b"x1", b"\xc3\x89"]
    counter, whole = PieceCounter(vocabulary), {*vocabulary, *(bytes([b]) for b in range(256))}

    def cut(word):
        n = at = 0
        while at < len(word):
            at = next(end for end in range(len(word), at, -1) if word[at:end] in whole)
            n += 1
        return n

    for word in (b"", b"abcd", b"abcdabcdeab", b" w1x12abcabcd", "ÉÉab".encode()):
        assert counter.count(word) == cut(word)
    assert {r["doc_id"]: r["n_bytes"] for r in count_pieces(docs, vocabulary).collect()} == {i: len(t.encode()) for i, t in _texts(docs).items()}


def test_quality_counts(docs):
    found = {r["doc_id"]: r for r in quality_rules(docs).collect()}
    for i, text in _texts(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert found[i]["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (found[i]["base_failed"] and found[i]["kept"])


def test_quality_rejects_symbol_junk(spark):
    # Made-up group: ordinary texts and one full of symbols.
    rows = [(i, " ".join(f"word{(i * k) % 50}" for k in range(60)), "en", "s") for i in range(1, 60)] + [(99, "*** $$$ ### " * 3 + "a1 b2 c3 d4 %%% &&& <<< >>> ||| e5 f6", "en", "s")]
    verdict = {r["doc_id"]: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), max_repeated=100).collect()}
    assert not verdict[99]["kept"] and all(verdict[i]["kept"] for i in range(1, 60))


def test_quality_rejects_table_fragments(spark):
    # Made-up group: ordinary texts and one cut out of a table.
    rows = [(i, " ".join(f"word{(i * k) % 50}" for k in range(60)), "en", "s") for i in range(1, 60)] + [(99, " ".join(f"word{k}|" if k % 3 else f"word{k}" for k in range(60)), "en", "s")]
    verdict = {r["doc_id"]: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), max_repeated=100).collect()}
    assert not verdict[99]["kept"] and all(verdict[i]["kept"] for i in range(1, 60))


def test_quality_judges_small_groups(spark):
    # Made-up groups: a large one, and small ones of its language, of another and of none, each with a text full of symbols.
    junk = "*** $$$ ### " * 3 + "a1 b2 c3 d4 %%% &&& <<< >>> ||| e5 f6"
    small = [("en", "t"), ("en", None), ("fr", "s"), (None, None)]
    rows = [(i, " ".join(f"word{(i * k) % 50}" for k in range(60)), *(small[i % 4] if i < 12 else ("en", "s"))) for i in range(1, 80)]
    rows += [(100 + i, junk, *group) for i, group in enumerate(small)]
    found = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), max_repeated=100).collect()
    assert {r["doc_id"]: r["kept"] for r in found} == {row[0]: row[0] < 100 for row in rows}


def test_jaccard_groups_match_all_pairs(docs):
    for percent, width in ((80, 5), (90, 3)):
        sets = {}
        for i, text in _texts(docs).items():
            w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
            sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
        group = {i: i for i in sets}
        for _ in sets:
            for i, a in sets.items():
                for j, b in sets.items():
                    if a and b and 100 * len(a & b) >= percent * len(a | b):
                        group[i] = min(group[i], group[j])
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join(docs, percent, width).collect()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_strings_match_a_scan(docs):
    seen, expected = set(), {}
    for i, text in sorted(_texts(docs).items()):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            gone[k : k + 100] |= data[k : k + 100] in seen
            seen.add(data[k : k + 100])
        expected[i] = hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest()
    assert {r["doc_id"]: hashlib.sha256(r["kept"]).hexdigest() for r in remove_repeats(docs).collect()} == expected
    for r in remove_repeats(docs, whole_characters=True).collect():
        bytes(r["kept"]).decode()


def test_suffix_array_is_sorted():
    random = np.random.default_rng(1)
    for size in (1, 2, 7, 50, 400):
        for letters in (1, 2, 20):
            data = random.integers(0, letters, size).astype(np.uint8)
            text = data.tobytes()
            assert suffix_array(data).tolist() == sorted(range(size), key=lambda i: text[i:])


def test_repeated_paragraphs_go_but_the_first_stays(docs):
    found = {r["doc_id"]: r for r in remove_repeated_paragraphs(docs).collect()}
    texts = _texts(docs)
    assert found[4]["removed"] == [] and found[5]["text"] == "" and found[6]["text"] == ""
    assert found[7]["text"].strip() == texts[7].split("\n")[0] and found[8]["text"] == ""
    assert found[12]["n_removed"] == 0 and found[14]["text"] == "" and found[0]["text"] == found[1]["text"] == ""


def test_passages_go_wherever_they_stand_in_a_text(spark):
    # Made-up texts: some share a passage that begins within a line, others only a short common line.
    random = np.random.default_rng(2)
    say = lambda: " ".join(f"w{k}" for k in random.integers(0, 99999, random.integers(5, 14))).capitalize() + "."
    passage, line = " ".join(say() for _ in range(12)), "Orders placed before noon leave our cellar the same day."
    with_passage = {i for i in range(2, 60, 5)}
    rows = [(i, " ".join(say() for _ in range(6)) + f"\n{line}\nThen " + (f"again {passage} and " if i in with_passage else "") + " ".join(say() for _ in range(8))) for i in range(60)]
    found = {r["doc_id"]: r for r in remove_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in found.items() if r["removed"]} == with_passage - {2}
    assert all(len(r["text"]) > 0.9 * (len(text) - len(passage)) and r["common"] == ([1] if i else []) for (i, text), r in zip(rows, [found[i] for i, _ in rows], strict=True))
    assert all(r["n_removed"] > 0.6 * len(passage) for i, r in found.items() if i in with_passage - {2})


def test_passages_without_punctuation_go_too(spark):
    # Made-up texts of random words without any full stop; every fourth holds one of two passages.
    random = np.random.default_rng(6)
    say = lambda n: " ".join(f"w{k}" for k in random.integers(0, 99999, n))
    passages = [say(90), say(120)]
    rows = [(i, f"{say(70)} {passages[i // 4 % 2].upper() if i % 3 else passages[i // 4 % 2]} {say(80)}" if i % 4 == 0 else say(200)) for i in range(48)]
    rows += [(100, "same " * 300), (101, "same"), (102, None)]
    found = {r["doc_id"]: r for r in remove_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in found.items() if r["removed"]} == {i for i in range(8, 48, 4)} | ({100} if found[100]["removed"] else set())
    for i in range(8, 48, 4):
        assert 0.5 * len(passages[i // 4 % 2]) < found[i]["n_removed"] < 1.3 * len(passages[i // 4 % 2])


def test_lines_are_hashed_with_the_paragraphs():
    text = "\nOne two three four five\nsix seven\n\n  one TWO three\tfour five \nfive four three two one"
    lines = paragraph_shingles(text, 5, 30, lines=True)[3]
    assert [line for line, _ in lines] == [1, 4, 5]
    assert lines[0][1] == lines[1][1] != lines[2][1]


def test_remembered_words_take_bounded_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, plain = WordTokenizer(path, remembered=1000), Tokenizer.from_file(path)
    for k in range(300):  # long words of digits and letters, made up for the test
        text = " ".join(["the", *(f"{k}x{j}" * 20 for j in range(3)), f"{k - 1}x0" * 20])
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert sum(map(len, encode.known)) + sum(map(len, encode.older)) < 18_000


def test_paragraphs_cover_every_sentence_and_overlap_little():
    random = np.random.default_rng(4)
    for _ in range(2000):
        lengths = random.integers(1, random.choice([4, 15, 90]), random.integers(1, 30))
        starts, n = np.cumsum(lengths) - lengths, int(lengths.sum())
        bounds = paragraph_bounds(starts, random.choice(3, len(starts), p=[0.6, 0.25, 0.15]), n, 30)
        ends = np.append(starts[1:], n)
        assert {k for first, last in bounds for k in range(first, last)} == set(range(len(starts)))
        spans = [(int(starts[first]), int(ends[last - 1])) for first, last in bounds]
        assert all(b - a >= min(30, n) for a, b in spans)
        for (a, b), (c, d) in zip(spans, spans[1:]):
            assert max(0, min(b, d) - max(a, c)) < 0.8 * (max(b, d) - min(a, c))


def test_packing_keeps_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(docs, path, length=512).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text in _texts(docs).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        own = pieces[pieces.doc_id == i].sort_values("piece")
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(ids[k : k + 512], "<u4").tobytes()) for k in range(0, len(ids), 512)]
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum().tolist()[:-1]] and held.length.sum() <= 512
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 512) + 1


def test_mix_meets_capped_targets(docs):
    assert capped_targets({"a": 10, "b": 100}, {"a": 5, "b": 1}, 110, 2) == {"a": 20, "b": 90}
    mix = mix_sources(docs).toPandas()
    assert len(mix) == docs.count() and (mix.taken <= 2 * mix["size"]).all()
    assert (mix["target"] <= 2 * mix.source_size + 1e-6).all()
    again = mix_sources(docs.repartition(5)).toPandas()
    assert mix.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert repeat_documents(docs, mix_sources(docs)).count() == mix.copies.sum()


def test_neighbours_of_few_vectors_are_exact(spark):
    random = np.random.default_rng(0)
    vectors = random.standard_normal((90, 6)).round(3)
    vectors[10:14] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (201, [0.0] * 6), (202, [None] * 6), (203, [float("nan")] * 6)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(0, 90, 10):
        cosine = (unit @ unit[query]).round(6)
        order = [int(i) for i in np.lexsort((np.arange(90), -cosine)) if i != query][:5]
        assert found[found.query_id == query].sort_values("rank").vec_id.tolist() == order


def test_neighbours_are_found_among_many_leaves(spark):
    vectors = np.random.default_rng(0).standard_normal((6000, 32)).astype(np.float32)
    found = nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, leaf=8).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = {(q, int(i)) for q in range(0, 6000, 50) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(found) == 600 and len(true & set(zip(found.query_id, found.vec_id, strict=True))) >= 0.9 * len(true)


def test_few_vectors_of_the_leaves_seen_reach_the_floor():
    vectors = np.random.default_rng(1).standard_normal((8000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest(vectors[:2000], 6, 4)
    floors, places = Floors(forest, vectors[:2000]), forest.leaves(vectors)
    for query in vectors[::400]:
        leaves = forest.search(query, 40)
        cosines = (vectors @ query)[np.isin(places, leaves).any(axis=1)]
        assert 6 <= (cosines >= floors(query, leaves, 6)).sum() <= 100 < len(cosines)
    assert floors(query, leaves, 2001) < -1


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = jobs.toxicity_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert (scored.predicted == scored.toxic).mean() > 0.97 and (scored.toxic[scored.predicted == 1] == 1).mean() > 0.95


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (scan_licences(none), count_pieces(none, [b"a"]), quality_rules(none), jaccard_join(none), remove_repeats(none), remove_repeated_paragraphs(none),
                   pack_documents(none, path), mix_sources(none), nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.count() == 0
    assert score_toxicity(docs, learn_toxicity(docs, labels)).count() == docs.count()


def _linked(sets, percent):
    """Smallest reachable key of every set, by comparing all pairs."""
    group = {i: i for i in sets}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and b and 100 * len(a & b) >= percent * len(a | b)]
    for _ in sets:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return group


@pytest.mark.parametrize("percent, width", [(80, 5), (90, 3)])
def test_groups_of_many_near_copies_match_all_pairs(spark, percent, width):
    # Made-up groups: copies of one text with a few or many changed words, and unrelated texts around a common passage.
    random = np.random.default_rng(percent)
    base, passage = [[f"{name}{k}" for k in random.integers(0, 9999, size)] for name, size in (("b", 150), ("p", 60))]
    texts = []
    for i in range(240):
        words = list(base) if i % 3 else [f"u{k}" for k in random.integers(0, 9999, 40)] + passage
        for at in random.integers(0, len(words), random.integers(0, 9)):
            words[at] = f"c{random.integers(0, 99999)}"
        texts.append(words)
    sets = {i: {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} for i, w in enumerate(texts)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join(docs, percent, width).collect()}
    assert found == _linked(sets, percent) and len(set(found.values())) > 30
