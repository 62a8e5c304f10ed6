"""The whole monthly reconciliation as one Spark job.

``reconcile_catalog`` stages the three raw extracts, cleans them, merges
them, computes revenue, scores and splits the products and, only when every
blocking check passes, publishes the report and the CSV segments.  Given a
``run_tag`` it can be started again after a stop at any point: stages that
the same run already committed are reused, uncommitted partial writes are
never read, and the previous deliverables stay readable until the new ones
are committed.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook import schemas
from cellarbook.operators import quality
from cellarbook.operators.analytics import kpi_summary
from cellarbook.sources import delimited
from cellarbook.sources.extracts import Extracts
from cellarbook.sources.report import read_report_part
from cellarbook.sources.store import Files, TableStore
from cellarbook.plans import stages


@dataclass
class Expectations:
    """Optional blocking expectations of one run."""

    row_counts: dict[str, int] | None = None
    total_revenue: float | None = None

    def count(self, table: str) -> int | None:
        return (self.row_counts or {}).get(table)


EXPECT_PREFIX = "spark.cellarbook.expect."
COUNTED_TABLES = (
    "raw_erp", "raw_liaison", "raw_web", "erp_clean", "liaison_clean", "web_without_missing_sku",
    "web_clean", "products_merged", "revenue_by_product", "premium_wines", "ordinary_wines",
)


def expectations_from_conf(spark: SparkSession) -> Expectations:
    """Optional expectations given as session settings:
    ``spark.cellarbook.expect.<table>`` (row count) and
    ``spark.cellarbook.expect.total_revenue`` (euros)."""
    counts = {}
    for t in COUNTED_TABLES:
        v = spark.conf.get(EXPECT_PREFIX + t, None)
        if v not in (None, ""):
            counts[t] = int(v)
    total = spark.conf.get(EXPECT_PREFIX + "total_revenue", None)
    return Expectations(counts or None, float(total) if total not in (None, "") else None)


def input_fingerprint(spark: SparkSession, extracts: Extracts) -> dict:
    """Path, size and modification time of every input file (file metadata
    only, one listing per folder; no Spark job)."""
    files = Files(spark)
    return {k: sorted((p, *stat) for p, stat in files.stats(map(unquote, df.inputFiles())).items()) for k, df in extracts.items()}


def code_fingerprint() -> str:
    """Hash of this package's source, so stages written by other code are
    never reused."""
    import os

    import cellarbook

    root = os.path.dirname(os.path.abspath(cellarbook.__file__))
    digest = hashlib.sha256()
    for folder, _, files in sorted(os.walk(root)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(folder, f), "rb") as fh:
                    digest.update(f.encode() + fh.read())
    return digest.hexdigest()[:16]


def run_tag_for(extracts: Extracts, expectations: Expectations, extra: str = "") -> str:
    """A tag for one logical run: the input files, the parameters and the
    code that runs them."""
    spark = extracts.erp.sparkSession
    files = input_fingerprint(spark, extracts)
    payload = json.dumps(
        {
            "files": files,
            "counts": expectations.row_counts,
            "total": expectations.total_revenue,
            "extra": extra,
            "code": code_fingerprint(),
        },
        sort_keys=True,
    )
    return hashlib.sha256(payload.encode()).hexdigest()[:24]


def check_export(spark: SparkSession, folder: str | None, tables: stages.StageContext) -> DataFrame:
    """Read the deliverables in ``folder`` back and compare them with the tables
    they came from.

    The rows report the data rows of both sides.  A deliverable passes when
    these agree and its content does too, whatever its order; a missing one has
    a NULL count.
    """
    revenue, premium, ordinary = (tables.read(name) for name in ("revenue_by_product", "premium_wines", "ordinary_wines"))
    expected = {
        "summary": (4, kpi_summary(tables.read("total_revenue"), revenue, premium, ordinary)),
        "revenue_by_product": (tables.commit("revenue_by_product").rows, revenue),
        "premium_wines_csv": (tables.commit("premium_wines").rows, delimited.text_of(premium)),
        "ordinary_wines_csv": (tables.commit("ordinary_wines").rows, delimited.text_of(ordinary)),
    }
    rows = []
    for name, (count, content) in expected.items():
        found, same = None, False
        if folder is not None:
            if name.endswith("_csv"):
                path = f"{folder}/{name.removesuffix('_csv')}.csv"
                found = _safe_count(lambda p=path: delimited.read_csv(spark, p, _segment_text_schema()))
                written = lambda p=path: delimited.read_text(spark, p)
            else:
                written = lambda n=name, c=content: read_report_part(spark, folder + "/report", n).select(*c.columns)
                found = _safe_count(written)
            same = found == count and quality.fingerprint(written()) == quality.fingerprint(content)
        rows.append(("export", name, None if found is None else float(found), float(count), same))
    return spark.createDataFrame(rows, schemas.CHECK_SCHEMA)


def _segment_text_schema():
    from pyspark.sql import types as T

    return T.StructType([T.StructField(c, T.StringType()) for c in schemas.SEGMENT_COLUMNS])


def _safe_count(read) -> int | None:
    try:
        return read().count()
    except Exception:  # a missing or unreadable deliverable counts as missing
        return None


def reconcile_catalog(
    spark: SparkSession,
    extracts: Extracts,
    tables_root: str,
    publish_root: str,
    expectations: Expectations | None = None,
    run_tag: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the whole reconciliation and return its check rows.

    Raises ``quality.CheckFailed`` (carrying every reported row) when a
    blocking check fails; nothing is published then.  ``stop_after`` names a
    stage after which to stop, for exercising restarts.
    """
    exp = expectations or Expectations()
    tag = run_tag or run_tag_for(extracts, exp)
    ctx = stages.StageContext(TableStore(spark, tables_root), tag)
    publish = TableStore(spark, publish_root)

    def maybe_stop(stage: str) -> None:
        if stop_after == stage:
            raise InterruptedError(f"stopped after {stage}")

    checks: list = []
    raw_counts = stages.load_staging(ctx, extracts)
    maybe_stop("load_staging")
    for r in raw_counts.collect():
        want = exp.count(r["table_name"])
        if want is not None:
            checks.append(("row_count", r["table_name"], float(r["row_count"]), float(want), r["row_count"] == want))
    clean_counts = stages.clean_sources(ctx)
    maybe_stop("clean_sources")
    for r in clean_counts.collect():
        want = exp.count(r["table_name"])
        if want is not None:
            checks.append(("row_count", r["table_name"], float(r["row_count"]), float(want), r["row_count"] == want))
    merge = stages.merge_and_revenue(
        ctx, expected_rows=exp.count("products_merged"), expected_total=exp.total_revenue, enforce=False,
        expected_revenue_rows=exp.count("revenue_by_product"),
    )
    maybe_stop("merge_and_revenue")
    checks += [tuple(r) for r in merge.checks]
    seg = stages.segment_wines(ctx, enforce=False)
    maybe_stop("segment_wines")
    checks += [tuple(r) for r in seg.checks]
    for name, n in (("premium_wines", seg.premium_count), ("ordinary_wines", seg.ordinary_count)):
        want = exp.count(name)
        if want is not None:
            checks.append(("row_count", name, None if n is None else float(n), float(want), n == want))
    report = spark.createDataFrame(checks, schemas.CHECK_SCHEMA)
    rows = report.collect()
    quality.enforce(rows)
    stages.publish_deliverables(ctx, publish, lambda folder: quality.enforce(check_export(spark, folder, ctx).collect()))
    maybe_stop("publish")
    return spark.createDataFrame(rows, schemas.CHECK_SCHEMA)
