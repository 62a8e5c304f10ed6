"""Cleaning, joins, scores and checks on small hand-built extracts."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from cellarbook.operators import clean, joins, quality, revenue, stats
from tests import fixtures as fx

T0 = fx.T0
T1 = T0 + dt.timedelta(days=1)


def merged_of(e, ln, w):
    return joins.bridge_join(clean.erp_clean(e), clean.liaison_clean(ln), clean.web_clean(w))


def test_conflicting_duplicates_survive_whole_and_repeatably(spark):
    e = fx.erp(spark, [(1, 10.0, "instock"), (1, 12.0, "outofstock"), (2, 5.0), (None, 1.0)])
    results = set()
    for parts in (1, 3, 7):
        rows = clean.erp_clean(e.repartition(parts)).orderBy("product_id").collect()
        results.add(tuple(tuple(r) for r in rows))
    assert len(results) == 1
    rows = dict((r[0], r) for r in next(iter(results)))
    assert set(rows) == {1, 2}
    assert (rows[1][2], rows[1][4]) in {(10.0, "instock"), (12.0, "outofstock")}


def test_dedup_is_idempotent(spark):
    e = fx.erp(spark, [(1, 10.0), (1, 10.0), (2, 5.0)])
    once = clean.erp_clean(e)
    assert once.count() == 2
    again = clean.keep_first(once.withColumn("source_file", F.lit("x")).withColumn("source_row", F.lit(1)),
                             ["product_id"], clean.newest_line_first()).drop("source_file", "source_row")
    assert sorted(once.collect()) == sorted(again.collect())


def test_links_keep_null_keys_until_the_join(spark):
    ln = fx.links(spark, [(1, None), (2, "  "), (3, " S3 "), (None, "S9")])
    got = {r[0]: r[1] for r in clean.liaison_clean(ln).collect()}
    assert got == {1: None, 2: None, 3: "S3"}


def test_web_survivor_prefers_product_then_latest(spark):
    w = fx.web(
        spark,
        [
            (1, "A", "attachment", T1, 9),
            (2, "A ", "product", T0, 3),
            (3, "A", "product", None, 4),
            (4, "B", "attachment", T0, 1),
            (5, "B", "attachment", T1, 2),
            (6, "b", "product", T0, 7),
            (7, "   ", "product", T1, 1),
            (8, None, "product", T1, 1),
        ],
    )
    got = {r["clean_sku"]: r["total_sales"] for r in clean.web_clean(w).collect()}
    assert got == {"A": 3, "B": 2, "b": 7}
    assert clean.web_without_missing_sku(w).count() == 6


def test_whole_posts_are_not_sorted_before_their_shuffle(spark, scratch_dir):
    posts = fx.web(spark, [(1, "A", "attachment", T1, 5), (2, " A", "product", T0, 6), (3, "B", "product", None, 7)])
    posts.unionByName(posts).write.parquet(f"{scratch_dir}/posts")
    best = clean.web_clean(spark.read.parquet(f"{scratch_dir}/posts"))
    assert sorted((r["clean_sku"], r["total_sales"]) for r in best.collect()) == [("A", 6), ("B", 7)]
    plan = best._jdf.queryExecution().executedPlan().initialPlan().toString()
    wide = [part for part in plan.split("Exchange ") if "FileScan" in part and "post_content" in part]
    assert wide and not any("Sort [" in part for part in wide)


def test_key_identity_is_exact(spark):
    e = fx.erp(spark, [(1, 10.0), (2, 20.0)])
    ln = fx.links(spark, [(1, "007"), (2, "a")])
    w = fx.web(spark, [(10, "7", "product", T0, 1), (11, "A", "product", T0, 1)])
    assert merged_of(e, ln, w).count() == 0


def test_shared_sku_gives_two_rows_and_fails_uniqueness(spark):
    e, ln, w = fx.catalogue(spark, [10.0, 20.0], shared_sku=True)
    merged = merged_of(e, ln, w)
    assert merged.count() == 2
    rows = {r["subject"]: r for r in quality.union_checks(
        [quality.check_unique(merged, "product_id", "products_merged"), quality.check_unique(merged, "sku", "products_merged")]
    ).collect()}
    assert rows["products_merged.product_id"]["passed"]
    assert not rows["products_merged.sku"]["passed"] and rows["products_merged.sku"]["actual"] == 1.0
    with pytest.raises(quality.CheckFailed):
        quality.enforce(rows.values())


def test_null_key_fails_uniqueness_by_one(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "k bigint")
    row = quality.check_unique(df, "k", "t").first()
    assert row["actual"] == 1.0 and not row["passed"]


def test_score_of_exactly_two_is_not_premium(spark):
    e, ln, w = fx.catalogue(spark, [10.0, 10.0, 10.0, 10.0, 20.0])
    merged = merged_of(e, ln, w)
    st = stats.collect_price_stats(merged)
    scored = stats.score_products(merged, st)
    z = {r["product_id"]: r["price_zscore"] for r in scored.collect()}
    assert z[5] == pytest.approx(2.0)
    assert scored.where("is_premium").count() == 0


def test_missing_prices_are_ordinary_and_skipped(spark):
    prices = [10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 16.0, 17.0, 18.0, 19.0, 20.0, 200.0, None, float("nan")]
    e, ln, w = fx.catalogue(spark, prices)
    merged = merged_of(e, ln, w)
    st = stats.collect_price_stats(merged)
    assert st.products == 14 and st.priced == 12
    scored = stats.score_products(merged, st)
    premium, ordinary = stats.segment_split(scored)
    assert [r["product_id"] for r in premium.collect()] == [12]
    assert ordinary.count() == 13
    assert {r["product_id"] for r in ordinary.where(F.col("price_zscore").isNull()).collect()} == {13, 14}
    z = [r[0] for r in scored.where(F.col("price_zscore").isNotNull()).select("price_zscore").collect()]
    mean = sum(z) / len(z)
    assert mean == pytest.approx(0.0, abs=1e-9)
    assert (sum((v - mean) ** 2 for v in z) / len(z)) ** 0.5 == pytest.approx(1.0)


def test_constant_price_fails_variance(spark):
    e, ln, w = fx.catalogue(spark, [0.1, 0.1, 0.1])
    merged = merged_of(e, ln, w)
    assert not quality.check_variance(merged).first()["passed"]
    with pytest.raises(ValueError):
        stats.validate_for_scoring(stats.collect_price_stats(merged))


def test_all_null_prices_pass_variance_and_are_ordinary(spark):
    e, ln, w = fx.catalogue(spark, [None, None])
    merged = merged_of(e, ln, w)
    assert quality.check_variance(merged).first()["passed"]
    st = stats.collect_price_stats(merged)
    stats.validate_for_scoring(st)
    assert stats.score_products(merged, st).where("is_premium").count() == 0


def test_empty_input(spark):
    e, ln, w = fx.catalogue(spark, [10.0])
    merged = merged_of(e, ln, w).limit(0)
    assert not quality.check_non_empty(merged).first()["passed"]
    total = revenue.total_revenue(revenue.revenue_by_product(merged))
    assert total.first()[0] is None
    assert not quality.check_total(total, 0.0).first()["passed"]


def test_total_check_compares_cents(spark):
    e, ln, w = fx.catalogue(spark, [1.005, 20.0])
    total = revenue.total_revenue(revenue.revenue_by_product(merged_of(e, ln, w)))
    assert total.first()[0] == 21.0
    assert quality.check_total(total, 21.0).first()["passed"]
    assert not quality.check_total(total, 21.01).first()["passed"]


def test_row_count_check(spark):
    df = spark.createDataFrame([(1,), (1,)], "k int")
    assert quality.check_row_count(df, "t", 2).first()["passed"]
    assert not quality.check_row_count(df, "t", 3).first()["passed"]


def test_price_statistics_do_not_depend_on_partitioning(spark):
    prices = [round(0.37 * i + 1 / (i + 3), 12) for i in range(1, 400)] + [1e4 / 3]
    df = spark.createDataFrame([(p,) for p in prices], "price double")
    seen = {stats.collect_price_stats(df.repartition(n)) for n in (1, 3, 7, 16)}
    seen.add(stats.collect_price_stats(df.orderBy(F.col("price").desc()).coalesce(2)))
    assert len(seen) == 1
    st_ = next(iter(seen))
    mean = sum(prices) / len(prices)
    assert st_.mean == pytest.approx(mean, rel=1e-12)
    assert st_.sd == pytest.approx((sum((p - mean) ** 2 for p in prices) / len(prices)) ** 0.5, rel=1e-9)


@pytest.mark.parametrize("prices", [[0.1, 0.1, 0.100001], [1e-12, 2e-12, 4e-12], [1e12, 1e12 + 1, 1e12 + 5]])
def test_close_small_and_large_prices_are_scored(spark, prices):
    df = spark.createDataFrame([(p,) for p in prices], "price double")
    found = stats.collect_price_stats(df)
    assert found.sd == pytest.approx(statistics.pstdev(prices), rel=1e-3)
    scores = [r[0] for r in df.select(stats.zscore("price", found)).collect()]
    assert statistics.fmean(scores) == pytest.approx(0, abs=1e-3) and statistics.pstdev(scores) == pytest.approx(1, rel=1e-3)
