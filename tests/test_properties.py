"""Properties of deduplication and segmentation over generated extracts."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellarbook.operators import clean, stats
from tests import fixtures as fx

keys = st.sampled_from(["A", "A ", " A", "a", "B", "0", "  ", None, "\tA"])
types = st.sampled_from(["product", "attachment", None, "Product"])
times = st.one_of(st.none(), st.integers(0, 5).map(lambda d: fx.T0 + dt.timedelta(days=d)))
posts = st.lists(st.tuples(keys, types, times, st.integers(0, 9)), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=posts, parts=st.integers(1, 5))
def test_web_clean_ignores_partitioning_and_order(spark, rows, parts):
    web = fx.web(spark, [(i, k, t, m, s) for i, (k, t, m, s) in enumerate(rows)])
    base = sorted(clean.web_clean(web).collect())
    shuffled = sorted(clean.web_clean(web.repartition(parts).orderBy("post_id", ascending=False)).collect())
    assert base == shuffled
    keys_seen = {r["clean_sku"] for r in base}
    assert len(keys_seen) == len(base)
    # Each survivor is a product post whenever its SKU has one.
    typed = {(r["sku"], r["post_type"]) for r in clean.web_without_missing_sku(web).collect()}
    for r in base:
        if (r["clean_sku"], "product") in typed:
            assert r["post_type"] == "product"


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prices=st.lists(st.one_of(st.none(), st.floats(0.5, 1000, allow_nan=False)), min_size=2, max_size=30))
def test_segments_are_disjoint_and_cover(spark, prices):
    e, ln, w = fx.catalogue(spark, prices)
    from cellarbook.operators import joins

    merged = joins.bridge_join(clean.erp_clean(e), clean.liaison_clean(ln), clean.web_clean(w))
    st_ = stats.collect_price_stats(merged)
    if st_.constant:
        return
    premium, ordinary = stats.segment_split(stats.score_products(merged, st_))
    p = {r["product_id"] for r in premium.collect()}
    o = {r["product_id"] for r in ordinary.collect()}
    assert not (p & o)
    assert p | o == set(range(1, len(prices) + 1))
