"""The streaming reconciliation on hand-built export files."""

import datetime as dt
import os

import pytest

from cellarbook.operators import clean
from cellarbook.sources.store import TableStore
from cellarbook.streaming.best_post import PREMIUM, REVENUE, STATE, TOTAL, CatalogueStream
from tests import fixtures as fx

T0 = fx.T0


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_late_rows_restart_and_replay(spark, scratch_dir):
    e, ln, _ = fx.catalogue(spark, [10.0, 20.0, 30.0, 400.0])
    rows = [
        (1, "S1", "attachment", T0 + dt.timedelta(days=5), 1),
        (2, "S2", "product", T0, 2),
        (3, "S3", "product", None, 3),
        (4, "S4", "product", T0, 4),
        # arrives later but is an older product post: still beats the newer attachment
        (5, "S1", "product", T0 - dt.timedelta(days=30), 7),
        (6, "S2", "product", T0 + dt.timedelta(days=1), 9),
        (7, "S3 ", "product", T0, 5),
        (8, "  ", "product", T0, 1),
    ]
    web = fx.web(spark, rows)
    landing = os.path.join(scratch_dir, "landing")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    stream = CatalogueStream(TableStore(spark, os.path.join(scratch_dir, "tables")), clean.erp_clean(e), clean.liaison_clean(ln))

    _land(web.where("post_id <= 4"), landing)
    stream.start(spark, landing, checkpoint).awaitTermination()
    first = {r["clean_sku"]: r["total_sales"] for r in stream.best_posts().collect()}
    assert first == {"S1": 1, "S2": 2, "S3": 3, "S4": 4}

    _land(web.where("post_id > 4"), landing)
    stream.start(spark, landing, checkpoint).awaitTermination()
    final = {r["clean_sku"]: r["total_sales"] for r in stream.best_posts().collect()}
    assert final == {r["clean_sku"]: r["total_sales"] for r in clean.web_clean(web).collect()}
    assert final == {"S1": 7, "S2": 9, "S3": 5, "S4": 4}

    # Replaying an applied batch changes no row.
    before = sorted(map(str, stream.store.read(STATE).collect()))
    stream.apply_batch(stream.store.read(STATE).where("clean_sku = 'S1'"), 0)
    assert sorted(map(str, stream.store.read(STATE).collect())) == before

    total = stream.total().first()["total_revenue"]
    assert total == 10.0 * 7 + 20.0 * 9 + 30.0 * 5 + 400.0 * 4
    premium = [r["product_id"] for r in stream.premium().collect()]
    assert premium == []  # four products: a z-score above 2 is impossible


class _Stops(TableStore):
    """A store that fails right after it has written a named table."""

    after: str | None = None

    def commit(self, name, *args, **layout):
        commit = super().commit(name, *args, **layout)
        if name == self.after:
            self.after = None
            raise InterruptedError(f"stopped after {name}")
        return commit


@pytest.mark.parametrize("table", [STATE, REVENUE, TOTAL, PREMIUM])
def test_stop_after_any_write_loses_nothing(spark, scratch_dir, table):
    e, ln, _ = fx.catalogue(spark, [10.0, 20.0, 30.0])
    web = fx.web(spark, [(i, f"S{i}", "product", T0, i) for i in (1, 2, 3)])
    landing, checkpoint = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "checkpoint")
    _land(web, landing)
    store = _Stops(spark, os.path.join(scratch_dir, "tables"))
    store.after = table
    stream = CatalogueStream(store, clean.erp_clean(e), clean.liaison_clean(ln))
    with pytest.raises(Exception, match="stopped after"):
        stream.start(spark, landing, checkpoint).awaitTermination()
    stream.start(spark, landing, checkpoint).awaitTermination()
    assert stream.total().first()["total_revenue"] == 10.0 + 40.0 + 90.0
    assert stream.revenue().count() == 3 and stream.premium().count() == 0
    # A new checkpoint on the existing tables comes to the same result.
    stream.start(spark, landing, checkpoint + "-new").awaitTermination()
    assert stream.total().first()["total_revenue"] == 10.0 + 40.0 + 90.0
