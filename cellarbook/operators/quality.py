"""Blocking data-quality checks.

Each check is a small aggregate that returns rows of
``(check_name, subject, actual, expected, passed)``.  ``enforce`` collects
those rows (one per check) and raises after reporting them when one failed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.money import cents

log = logging.getLogger(__name__)


class CheckFailed(ValueError):
    """A blocking check failed; ``rows`` holds every reported check row."""

    def __init__(self, message: str, rows: list):
        super().__init__(message)
        self.rows = rows


def _check_row(name: str, subject: str, actual: Column, expected: Column, passed: Column) -> list[Column]:
    return [
        F.lit(name).alias("check_name"),
        F.lit(subject).alias("subject"),
        actual.cast("double").alias("actual"),
        expected.cast("double").alias("expected"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    ]


def fingerprint(df: DataFrame) -> tuple:
    """Row count and a sum of row hashes: equal for two tables of the same rows
    in any order, and different when a value, a NULL or a repeated row differs."""
    missing = [F.col(c).isNull() for c in df.columns]
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns, *missing).cast("decimal(20,0)"))).first())


def check_row_count(df: DataFrame, subject: str, expected: int) -> DataFrame:
    """The table holds exactly ``expected`` rows (repeated lines counted)."""
    n = F.count(F.lit(1))
    return df.agg(*_check_row("row_count", subject, n, F.lit(expected), n == F.lit(expected)))


def unique_excess(column: str) -> Column:
    """Rows minus exact distinct non-NULL values: a NULL counts as an excess row."""
    return F.count(F.lit(1)) - F.count_distinct(F.col(column))


def check_unique(df: DataFrame, column: str, table: str) -> DataFrame:
    """The column holds no repeated and no NULL value."""
    excess = unique_excess(column)
    return df.agg(*_check_row("unique", f"{table}.{column}", excess, F.lit(0), excess == F.lit(0)))


def check_total(total: DataFrame, expected: float, column: str = "total_revenue") -> DataFrame:
    """The total equals ``expected`` to the cent; a NULL total fails."""
    actual = F.col(column)
    passed = actual.isNotNull() & (cents(actual) == F.lit(round(expected * 100)))
    return total.select(*_check_row("total", column, actual, F.lit(expected), passed))


def check_non_empty(df: DataFrame, subject: str = "products_merged") -> DataFrame:
    """Refuse to segment an empty table."""
    n = F.count(F.lit(1))
    return df.agg(*_check_row("non_empty", subject, n, F.lit(0), n > F.lit(0)))


def check_variance(df: DataFrame, column: str = "price", table: str = "products_merged") -> DataFrame:
    """Refuse to score non-NULL values that are all equal.  All-NULL passes."""
    x = F.when(~F.isnan(F.col(column)), F.col(column))
    constant = (F.count(x) > F.lit(0)) & (F.min(x) == F.max(x))
    return df.agg(
        *_check_row("variance", f"{table}.{column}", F.stddev_pop(x), F.lit(0), ~constant)
    )


def union_checks(checks: Sequence[DataFrame]) -> DataFrame:
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def enforce(rows: Iterable) -> list:
    """Report check rows and raise ``CheckFailed`` when any did not pass."""
    rows = list(rows)
    for r in rows:
        log.info("check %s %s actual=%s expected=%s passed=%s", *r)
    failed = [r for r in rows if not r["passed"]]
    if failed:
        desc = ", ".join(f"{r['check_name']}:{r['subject']} (actual {r['actual']}, expected {r['expected']})" for r in failed)
        raise CheckFailed(f"blocking check failed: {desc}", rows)
    return rows
