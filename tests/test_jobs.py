"""The staged reconciliation: blocking checks, publication and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from cellarbook.operators.quality import CheckFailed
from cellarbook.plans import stages
from cellarbook.plans.reconcile import Expectations, reconcile_catalog
from cellarbook.sources.extracts import Extracts
from cellarbook.sources.store import TableStore
from tests import fixtures as fx


def _extracts(spark, prices, shared=False):
    e, ln, w = fx.catalogue(spark, prices, shared_sku=shared)
    return Extracts(e, ln, w)


PRICES = [float(p) for p in range(1, 30)] + [500.0]


def test_successful_run_publishes(spark, scratch_dir):
    tables, publish = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "p")
    rows = reconcile_catalog(spark, _extracts(spark, PRICES), tables, publish, Expectations(total_revenue=sum(PRICES)), run_tag="ok").collect()
    assert all(r["passed"] for r in rows)
    assert {r["check_name"] for r in rows} == {"unique", "non_empty", "variance", "total"}
    folder = stages.deliverables_folder(TableStore(spark, publish))
    assert folder is not None
    assert spark.read.parquet(folder + "/report/summary").count() == 4


def test_failed_check_keeps_earlier_deliverables(spark, scratch_dir):
    tables, publish = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "p")
    reconcile_catalog(spark, _extracts(spark, PRICES), tables, publish, run_tag="first")
    before = stages.deliverables_folder(TableStore(spark, publish))
    with pytest.raises(CheckFailed) as failed:
        reconcile_catalog(spark, _extracts(spark, [1.0, 2.0, 3.0], shared=True), tables, publish, run_tag="second")
    subjects = {r["subject"]: r["passed"] for r in failed.value.rows}
    assert subjects["products_merged.sku"] is False
    assert stages.deliverables_folder(TableStore(spark, publish)) == before


def test_wrong_expected_total_blocks_publication(spark, scratch_dir):
    tables, publish = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "p")
    with pytest.raises(CheckFailed):
        reconcile_catalog(spark, _extracts(spark, PRICES), tables, publish, Expectations(total_revenue=1.0), run_tag="x")
    assert stages.deliverables_folder(TableStore(spark, publish)) is None


@pytest.mark.parametrize("stop", ["load_staging", "clean_sources", "merge_and_revenue", "segment_wines", "publish"])
def test_restart_equals_uninterrupted_run(spark, scratch_dir, stop):
    ex = _extracts(spark, PRICES)
    ref_t, ref_p = os.path.join(scratch_dir, "rt"), os.path.join(scratch_dir, "rp")
    reconcile_catalog(spark, ex, ref_t, ref_p, run_tag="ref")
    t, p = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "p")
    with pytest.raises(InterruptedError):
        reconcile_catalog(spark, ex, t, p, run_tag="run", stop_after=stop)
    reconcile_catalog(spark, ex, t, p, run_tag="run")
    ref_store, store = TableStore(spark, ref_t), TableStore(spark, t)
    for name in ("erp_clean", "web_clean", "products_merged", "revenue_by_product", "premium_wines", "ordinary_wines"):
        assert sorted(ref_store.read(name).collect()) == sorted(store.read(name).collect()), name
    a = stages.deliverables_folder(TableStore(spark, ref_p))
    b = stages.deliverables_folder(TableStore(spark, p))
    for part in ("premium_wines.csv", "ordinary_wines.csv"):
        assert sorted(spark.read.text(f"{a}/{part}").collect()) == sorted(spark.read.text(f"{b}/{part}").collect())


def test_segment_stage_refuses_constant_prices(spark, scratch_dir):
    tables, publish = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "p")
    with pytest.raises(CheckFailed):
        reconcile_catalog(spark, _extracts(spark, [0.1, 0.1, 0.1]), tables, publish, run_tag="c")
    assert not TableStore(spark, tables).exists("premium_wines")


def test_expectations_from_session_settings(spark, small_dir):
    from cellarbook.plans import runs

    key = "spark.cellarbook.expect.raw_erp"
    try:
        spark.conf.set(key, "156")
        rows = {r["subject"]: r for r in runs.check_row_count(spark, small_dir).collect()}
        assert rows["raw_erp"]["passed"] and rows["raw_erp"]["expected"] == 156.0
        spark.conf.set(key, "157")
        rows = {r["subject"]: r for r in runs.check_row_count(spark, small_dir).collect()}
        assert not rows["raw_erp"]["passed"]
        with pytest.raises(CheckFailed):
            runs.load_staging(spark, small_dir)
        spark.conf.set("spark.cellarbook.expect.total_revenue", "1.0")
        assert not runs.check_total(spark, small_dir).first()["passed"]
        checks = {r["check_name"] for r in runs.reconcile_catalog(spark, small_dir).collect()}
        assert "total" in checks and "row_count" in checks
    finally:
        spark.conf.unset(key)
        spark.conf.unset("spark.cellarbook.expect.total_revenue")
