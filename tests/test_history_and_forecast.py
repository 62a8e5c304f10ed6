"""Reports kept by run date, the demand forecast, scans of stored columns and extracts from workbooks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellarbook.operators.forecast import demand_forecast, first_month
from cellarbook.operators.sales import counted_lines
from cellarbook.plans.history import read_report, report_changes, store_report
from cellarbook.sources.extracts import read_sales, read_workbooks
from cellarbook.sources.store import TableStore


def test_reports_by_run_date(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    june, july = dt.date(2025, 6, 1), dt.date(2025, 7, 1)
    schema = "product_id long, revenue double, sku string"
    first = spark.createDataFrame([(1, 5.0, "a"), (2, None, "b"), (3, 7.0, "c"), (4, None, "d"), (5, 1.0, "e")], schema)
    second = spark.createDataFrame([(1, 5.0, "new"), (2, None, "b"), (3, None, "c"), (4, 0.0, "d"), (6, None, "f")], schema)
    store_report(store, june, first)
    store_report(store, july, first)
    assert report_changes(store, june, july).count() == 0
    for _ in range(2):  # storing a run again replaces its date alone
        store_report(store, july, second)
        found = {r["product_id"]: tuple(r)[1:] for r in report_changes(store, june, july).collect()}
        assert found == {3: ("changed", 7.0, None), 4: ("changed", None, 0.0), 5: ("left", 1.0, None), 6: ("entered", None, None)}
    assert read_report(store, june).count() == 5
    with pytest.raises(FileNotFoundError):
        report_changes(store, june, dt.date(2025, 8, 1))


def _error(forecast, column):
    return ((forecast[column] - forecast.sold_units) ** 2 / (1 + forecast.before.clip(lower=0))).sum()


def test_forecast_beats_no_sales_and_last_year(spark, medium_dir):
    lines = counted_lines(read_sales(spark, medium_dir)).cache()
    start = first_month(lines)
    sold = lines.where("sku is not null").groupBy("sku", F.trunc(F.col("ordered_at").cast("date"), "month").alias("month")).agg(F.sum("quantity").alias("u"))
    before = sold.where(F.col("month") < F.lit(start)).groupBy("sku").agg(F.sum("u").alias("before"))
    last_year = sold.select("sku", F.add_months("month", 12).alias("month"), F.col("u").alias("last_year"))
    found = demand_forecast(lines, start).join(before, "sku").join(last_year, ["sku", "month"], "left").fillna(0).toPandas()
    found["none"] = 0.0
    assert len(found) == 12 * before.count() and found.forecast_units.notna().all()
    assert _error(found, "forecast_units") <= 0.97 * min(_error(found, "none"), _error(found, "last_year"))


def test_forecast_ignores_later_lines(spark, small_dir):
    lines = counted_lines(read_sales(spark, small_dir)).cache()
    start = first_month(lines)
    known = lines.where(F.col("ordered_at") < F.lit(start.isoformat()).cast("timestamp_ntz"))
    values = [{(r["sku"], r["month"]): round(r["forecast_units"], 9) for r in demand_forecast(part, start).collect()} for part in (lines, known)]
    assert values[0] == values[1] and values[0]


def test_scan_of_unknown_table_or_column_fails(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("wines", spark.createDataFrame([(1, " é\n")], "id long, name string"))
    assert [tuple(r) for r in store.scan("wines", ["name"]).collect()] == [(" é\n",)]
    with pytest.raises(Exception, match="vintage"):
        store.scan("wines", ["vintage"])
    with pytest.raises(FileNotFoundError):
        store.scan("beers", ["name"])


def test_missing_workbook_folder_fails(spark, scratch_dir):
    with pytest.raises(Exception, match="absent"):
        read_workbooks(spark, *[os.path.join(scratch_dir, "absent")] * 3).erp.count()
