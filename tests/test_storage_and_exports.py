"""Named tables, CSV dialect and report round trips."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cellarbook.operators.quality import fingerprint
from cellarbook.plans.reconcile import check_export, reconcile_catalog
from cellarbook.plans.stages import StageContext, deliverables_folder
from cellarbook.sources.extracts import read_extracts
from cellarbook.sources.store import Files, TableStore, stage_table


def test_stage_table_replaces_whole(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    second = spark.createDataFrame([(3, "ligne\nnouvelle é")], "k int, v string")
    back = stage_table(store, "t", first)
    assert sorted(back.collect()) == sorted(first.collect())
    stage_table(store, "t", second)
    assert store.read("t").collect() == second.collect()


def test_uncommitted_version_is_invisible(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    store.write("t", spark.createDataFrame([(1,)], "k int"))
    _, folder = store.new_version("t")
    spark.createDataFrame([(2,)], "k int").write.parquet(folder)  # written but never committed
    assert [r[0] for r in store.read("t").collect()] == [1]


def test_fingerprint_ignores_order_only(spark):
    frame = lambda rows: spark.createDataFrame(rows, "a string, b string")
    rows = [("x", None), ("y", "z"), ("y", "z"), (None, None)]
    same = fingerprint(frame(rows).repartition(3))
    assert same == fingerprint(frame(rows[::-1]))
    for other in ([(None, "x"), *rows[1:]], rows[1:], [*rows, rows[1]], [("x", ""), *rows[1:]], [rows[0], rows[1], rows[0], rows[3]]):
        assert fingerprint(frame(other)) != same
    assert fingerprint(frame([])) == (0, None)


def test_changed_value_fails_the_export_audit(spark, small_dir, scratch_dir):
    extracts = read_extracts(spark, small_dir)
    tables, publish = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "publish")
    reconcile_catalog(spark, extracts, tables, publish, run_tag="month")
    ctx = StageContext(TableStore(spark, tables), "month")
    folder = deliverables_folder(TableStore(spark, publish))
    assert all(r["passed"] for r in check_export(spark, folder, ctx).collect())
    assert [r["actual"] for r in check_export(spark, None, ctx).collect()] == [None] * 4

    dearer = ctx.read("ordinary_wines").withColumn("price", F.col("price") + 1)
    ctx.store.write("ordinary_wines", dearer, "month")
    audit = {r["subject"]: r for r in check_export(spark, folder, StageContext(TableStore(spark, tables), "month")).collect()}
    assert [name for name, r in audit.items() if not r["passed"]] == ["ordinary_wines_csv"]
    assert audit["ordinary_wines_csv"]["actual"] == audit["ordinary_wines_csv"]["expected"]


def test_paths_without_a_scheme_are_on_the_default_file_system(spark, scratch_dir):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.shared.link./catalog", f"file://{scratch_dir}")
    conf.set("fs.defaultFS", "viewfs://shared/")
    try:
        store = TableStore(spark, "/catalog/tables")
        store.write("t", spark.createDataFrame([(1,)], "k int"))
        assert [r[0] for r in store.read("t").collect()] == [1]
        stats = Files(spark).stats([f"/catalog/tables/t/_commits/{store.latest('t').version}.json"])
    finally:
        conf.set("fs.defaultFS", before)
    assert TableStore(spark, os.path.join(scratch_dir, "tables")).latest("t").rows == 1
    assert stats and not os.path.exists("/catalog")


def test_replaced_parts_leave_the_others(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    frame = lambda rows: spark.createDataFrame(rows, "k int, part string")
    store.replace_parts("t", frame([]), "part")
    assert store.read("t").columns == ["k"] and store.read("t").count() == 0
    first = store.replace_parts("t", frame([(1, "a"), (2, "b")]), "part")
    second = store.replace_parts("t", frame([(3, "b"), (4, "c")]), "part")
    assert sorted(r[0] for r in store.read("t").collect()) == [1, 3, 4]
    assert sorted(r[0] for r in store.read("t", first.version).collect()) == [1, 2]
    assert second.parts == {"part=a": first.version, "part=b": second.version, "part=c": second.version}
