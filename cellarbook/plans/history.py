"""Revenue reports kept by run date, and what changed between two of them.

Each date is a table of its own under one name, so that storing a run again
replaces that date alone and in one step, and earlier reports stay readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.sources.store import Commit, TableStore


def _dated(run_date: dt.date) -> str:
    return f"revenue_reports/run_date={run_date.isoformat()}"


def store_report(store: TableStore, run_date: dt.date, revenue: DataFrame) -> Commit:
    """Keeps the revenue per product of a run under its date."""
    return store.write(_dated(run_date), revenue)


def read_report(store: TableStore, run_date: dt.date) -> DataFrame:
    """The report of a date; one that was never stored raises."""
    return store.read(_dated(run_date))


def report_changes(store: TableStore, earlier: dt.date, later: dt.date) -> DataFrame:
    """Products that entered, left or changed revenue between two stored reports, from one aggregation over both."""
    sides = [read_report(store, day).select("product_id", "revenue", F.lit(number).alias("run")) for number, day in enumerate((earlier, later))]
    first, second = F.col("run") == 0, F.col("run") == 1
    both = sides[0].unionByName(sides[1]).groupBy("product_id").agg(
        F.max(F.when(first, F.col("revenue"))).alias("previous_revenue"), F.max(F.when(second, F.col("revenue"))).alias("revenue"), F.bool_or(first).alias("was"), F.bool_or(second).alias("remains")
    )
    change = F.when(~F.col("was"), "entered").when(~F.col("remains"), "left").when(~F.col("previous_revenue").eqNullSafe(F.col("revenue")), "changed")
    return both.withColumn("change", change).where("change is not null").select("product_id", "change", "previous_revenue", "revenue")
