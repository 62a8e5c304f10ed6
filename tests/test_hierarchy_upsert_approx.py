"""Parent chains, batch merges and approximate answers against brute force."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cellarbook.operators import clean
from cellarbook.operators.approx import approx_quantiles, frequent_keys
from cellarbook.operators.hierarchy import root_posts
from cellarbook.operators.upsert import merge_batch, merge_into, read_merged, replay_batches
from cellarbook.sources.store import TableStore


def brute_roots(edges):
    ids = {n for n, _ in edges}
    parent = {}
    for n, p in edges:
        if p is not None and p != 0 and p in ids:
            parent[n] = min(parent.get(n, p), p)
    out = {}
    for n in ids:
        seen, cur, depth = set(), n, 0
        while cur in parent:
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        out[n] = (cur, depth)
    return out


def test_root_posts_match_brute_force(spark):
    rnd = random.Random(7)
    edges = [(1, 0), (2, 1), (3, 2), (4, 3), (5, None), (6, 99), (7, 8), (8, 7), (9, 7), (10, 10), (2, 5)]
    # a long chain and a shared hot parent
    edges += [(100 + i, 100 + i - 1) for i in range(1, 300)] + [(100, 0)]
    edges += [(1000 + i, 1) for i in range(200)]
    edges += [(5000 + i, rnd.choice([0, None, 1, 2, 5000 + max(i - 1, 0)])) for i in range(50)]
    df = spark.createDataFrame(edges, "post_id bigint, post_parent bigint")
    got = {r[0]: (r[1], r[2]) for r in root_posts(df).collect()}
    assert got == brute_roots(edges)


def _erp_rows(n_files=3):
    rows = []
    for f in range(n_files):
        for r in range(2, 40):
            pid = (r * 7 + f) % 25 if r % 9 else None
            rows.append((pid, f % 2, float(r + f), r, "instock", f"erp_{f:03d}.xlsx", r))
    return rows


def test_upsert_newest_row_wins_and_restart_is_harmless(spark, scratch_dir):
    from cellarbook import schemas
    from pyspark.sql import types as T

    df = spark.createDataFrame(_erp_rows(), schemas.RAW_ERP)
    typed = T.StructType(schemas.ERP_CLEAN.fields + schemas.LINEAGE)

    def prep(batch):
        return clean.typed_projection(clean.drop_null_keys(batch, "product_id"), typed)

    cols = schemas.ERP_CLEAN.fieldNames()
    store = TableStore(spark, os.path.join(scratch_dir, "a"))
    with pytest.raises(InterruptedError):
        replay_batches(store, "erp", df, "source_file", prep, ["product_id"], clean.newest_line_first(), stop_after=1)
    got = replay_batches(store, "erp", df, "source_file", prep, ["product_id"], clean.newest_line_first()).select(*cols)
    again = replay_batches(store, "erp", df, "source_file", prep, ["product_id"], clean.newest_line_first()).select(*cols)
    assert sorted(got.collect()) == sorted(again.collect()) == sorted(clean.erp_clean(df).collect())


def test_quantiles_bracket_their_probability(spark):
    values = [float(i % 997) * 1.5 for i in range(5000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "price double")
    xs = sorted(v for v in values if v is not None)
    n = len(xs)
    for r in approx_quantiles(df, "price").collect():
        le = sum(1 for x in xs if x <= r["price_quantile"]) / n
        lt = sum(1 for x in xs if x < r["price_quantile"]) / n
        assert lt - 0.01 <= r["p"] <= le + 0.01


def test_frequent_keys_report_heavy_and_not_light(spark):
    keys = ["HOT"] * 300 + ["mid"] * 40 + [f"k{i}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "sku string")
    got = {r["sku"]: r["estimated_posts"] for r in frequent_keys(df, "sku").collect()}
    assert got == {"HOT": 300, "mid": 40}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upserts_end_at_the_clean_tables(spark, data_root, folder):
    from cellarbook.plans import runs

    d = os.path.join(data_root, folder)
    for upsert, batch in (
        (runs.erp_clean_upsert, runs.erp_clean),
        (runs.liaison_clean_upsert, runs.liaison_clean),
        (runs.web_clean_upsert, runs.web_clean),
    ):
        assert sorted(map(tuple, upsert(spark, d).collect())) == sorted(map(tuple, batch(spark, d).collect()))


def test_approx_distinct_within_three_percent(spark, data_root):
    from cellarbook.plans import runs

    d = os.path.join(data_root, "sf0.01")
    exact = {(r[0], r[1]): r[4] for r in runs.key_distinct_counts(spark, d).collect()}
    for r in runs.approx_distinct_skus(spark, d).collect():
        want = exact[(r[0], r[1])]
        assert abs(r[2] - want) <= 0.03 * want


def test_late_batch_with_lower_name_is_merged(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "late"))
    merge = lambda df: replay_batches(store, "t", df, "source_file", lambda d: d, ["k"], clean.newest_line_first())
    rows = [(1, 10, "b.xlsx", 1), (2, 20, "b.xlsx", 2)]
    frame = lambda r: spark.createDataFrame(r, "k long, v long, source_file string, source_row long")
    merge(frame(rows))
    late = rows + [(1, 5, "a.xlsx", 9), (3, 30, "a.xlsx", 1)]
    assert {(r["k"], r["v"]) for r in merge(frame(late)).collect()} == {(1, 10), (2, 20), (3, 30)}
    before = store.latest("t")
    merge(frame(late))
    assert store.latest("t") == before


def test_small_batch_rewrites_only_its_buckets(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "buckets"))
    order = clean.newest_line_first()
    frame = lambda rows: spark.createDataFrame(rows, "k long, v long, source_file string, source_row long")
    store.write("t", frame([(k, 0, "a.xlsx", k) for k in range(200)]), "whole")  # a target that was stored whole
    merge_into(store, "t", frame([(7, 1, "b.xlsx", 1)]), ["k"], order, "b", buckets=16)
    first = store.latest("t")
    assert len(first.parts) == 16
    merge_into(store, "t", frame([(7, 2, "c.xlsx", 1), (1000, 2, "c.xlsx", 2), (8, 9, "0.xlsx", 1)]), ["k"], order, "c", buckets=99)
    second = store.latest("t")
    assert 1 <= sum(version == second.version for version in second.parts.values()) <= 3
    assert set(second.parts) == set(first.parts)
    got = {r["k"]: r["v"] for r in store.read("t").collect()}
    assert got == {k: 0 for k in range(200)} | {7: 2, 1000: 2} and store.read("t").count() == 201


def test_merges_write_each_row_a_few_times(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "runs"))
    order = clean.newest_line_first()
    written, best = 0, {}
    for b in range(14):
        rows = [(k, b, f"{b * 5 % 14:02d}.xlsx", k) for k in range(b, b + 50)]  # names out of order: late batches
        best |= {k: max(best.get(k, ("",)), (name, v)) for k, v, name, _ in rows}
        merge_batch(store, "t", spark.createDataFrame(rows, "k long, v long, source_file string, source_row long"), ["k"], order, str(b), runs=3)
        held = store.latest("t")
        written += store.read_parts("t", held, [part for part, version in held.parts.items() if version == held.version]).count()
        assert len(held.parts) <= 6
    assert {r["k"]: (r["source_file"], r["v"]) for r in read_merged(store, "t", ["k"], order).collect()} == best
    assert written <= 3 * 14 * 50
