"""The six stages of the monthly reconciliation as Spark jobs.

Stages hand over data through named tables of a ``TableStore``: each stage
reads the tables of the one before and writes its own, so a stopped run can
resume from the last finished stage (see ``reconcile``).  Row counts come
from ``Observation`` metrics gathered while writing, so no table is read a
second time just to count it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarbook.operators import clean, joins, quality, revenue, stats
from cellarbook.operators.analytics import kpi_summary, with_revenue
from cellarbook.operators.ranking import price_order
from cellarbook.sources import delimited
from cellarbook.sources.extracts import Extracts
from cellarbook.sources.report import report_detail, write_report
from cellarbook.sources.store import Commit, TableStore

RAW_NAMES = {"erp": "raw_erp", "links": "raw_liaison", "web": "raw_web"}


@dataclass
class StageContext:
    """Where a run reads and writes, and which earlier outputs it may reuse.

    ``run_tag`` identifies one logical run (inputs and parameters).  A table
    whose newest version carries the same tag was finished by an earlier
    attempt of this run and is reused instead of rebuilt, unless it is among
    ``always``: the tables that the job at hand exists to write.
    """

    store: TableStore
    run_tag: str | None = None
    always: frozenset[str] = frozenset()
    versions: dict[str, Commit] = field(default_factory=dict)
    reused: list[str] = field(default_factory=list)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def table(self, name: str, build: Callable[[], DataFrame]) -> tuple[DataFrame, int]:
        """The rows of ``name`` for this run and their count: reused when this
        run already committed them, otherwise built, written and committed."""
        commit = self.store.latest(name) if self.run_tag is not None and name not in self.always else None
        if commit is not None and commit.run_tag == self.run_tag and commit.rows is not None:
            self.reused.append(name)
        else:
            commit = self.store.write(name, build(), self.run_tag)
        self.versions[name] = commit
        return self.store.read(name, commit.version), commit.rows

    def commit(self, name: str) -> Commit | None:
        """The version of ``name`` that this run made or reused, else the newest."""
        return self.versions.get(name) or self.store.latest(name)

    def read(self, name: str) -> DataFrame:
        """The rows of that version."""
        commit = self.commit(name)
        return self.store.read(name, None if commit is None else commit.version)


def _count_rows(spark: SparkSession, counts: dict[str, int], expected: dict[str, int] | None) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("expected", T.LongType()),
            T.StructField("passed", T.BooleanType()),
        ]
    )
    rows = []
    for name, n in counts.items():
        exp = (expected or {}).get(name)
        rows.append((name, n, exp, None if exp is None else n == exp))
    return spark.createDataFrame(rows, schema)


def _fail_on_mismatch(report: DataFrame, what: str) -> None:
    bad = [r for r in report.collect() if r["passed"] is False]
    if bad:
        raise quality.CheckFailed(
            f"{what}: row counts differ from expectations: "
            + ", ".join(f"{r['table_name']} {r['row_count']} != {r['expected']}" for r in bad),
            bad,
        )


def load_staging(ctx: StageContext, extracts: Extracts, expected: dict[str, int] | None = None) -> DataFrame:
    """Stage the three validated extracts as raw_erp, raw_liaison and raw_web,
    unchanged, and report their row counts; a count that differs from its
    expectation fails the job after writing."""
    counts = {}
    for key, df in extracts.items():
        _, counts[RAW_NAMES[key]] = ctx.table(RAW_NAMES[key], lambda df=df: df)
    report = _count_rows(ctx.spark, counts, expected)
    _fail_on_mismatch(report, "load_staging")
    return report


def clean_sources(ctx: StageContext, expected: dict[str, int] | None = None) -> DataFrame:
    """Build erp_clean, liaison_clean, web_without_missing_sku and web_clean
    from the staged raw tables."""
    s = ctx
    builders = {
        "erp_clean": lambda: clean.erp_clean(s.read("raw_erp")),
        "liaison_clean": lambda: clean.liaison_clean(s.read("raw_liaison")),
        "web_without_missing_sku": lambda: clean.web_without_missing_sku(s.read("raw_web")),
        "web_clean": lambda: clean.web_clean(s.read("raw_web")),
    }
    counts = {name: ctx.table(name, build)[1] for name, build in builders.items()}
    report = _count_rows(ctx.spark, counts, expected).select("table_name", "row_count", "expected", "passed")
    _fail_on_mismatch(report, "clean_sources")
    return report.select("table_name", "row_count")


@dataclass
class MergeResult:
    merged_rows: int
    revenue_rows: int
    duplicate_product_ids: int
    duplicate_skus: int
    total_revenue: float | None
    checks: list

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.merged_rows, self.revenue_rows, self.duplicate_product_ids, self.duplicate_skus, self.total_revenue)],
            "merged_rows bigint, revenue_rows bigint, duplicate_product_ids bigint, duplicate_skus bigint, total_revenue double",
        )


def merge_and_revenue(
    ctx: StageContext,
    expected_rows: int | None = None,
    expected_total: float | None = None,
    enforce: bool = True,
    expected_revenue_rows: int | None = None,
) -> MergeResult:
    """Join the clean tables, compute revenue per product and in total, and
    run the uniqueness (and optional count and total) checks."""
    s = ctx
    merged, n_merged = ctx.table(
        "products_merged",
        lambda: joins.bridge_join(s.read("erp_clean"), s.read("liaison_clean"), s.read("web_clean")),
    )
    rev, n_rev = ctx.table("revenue_by_product", lambda: revenue.revenue_by_product(merged))
    total_df, _ = ctx.table("total_revenue", lambda: revenue.total_revenue(rev))
    checks = [
        quality.check_unique(merged, "product_id", "products_merged"),
        quality.check_unique(merged, "sku", "products_merged"),
    ]
    if expected_rows is not None:
        checks.append(quality.check_row_count(merged, "products_merged", expected_rows))
    if expected_revenue_rows is not None or expected_rows is not None:
        wanted = expected_rows if expected_revenue_rows is None else expected_revenue_rows
        checks.append(quality.check_row_count(rev, "revenue_by_product", wanted))
    if expected_total is not None:
        checks.append(quality.check_total(total_df, expected_total))
    rows = quality.union_checks(checks).collect()
    total = total_df.first()["total_revenue"]
    by_subject = {r["subject"]: r for r in rows}
    result = MergeResult(
        n_merged,
        n_rev,
        int(by_subject["products_merged.product_id"]["actual"]),
        int(by_subject["products_merged.sku"]["actual"]),
        total,
        rows,
    )
    if enforce:
        quality.enforce(rows)
    return result


@dataclass
class SegmentResult:
    stats: stats.PriceStats
    premium_count: int | None
    ordinary_count: int | None
    checks: list

    def as_frame(self, spark: SparkSession) -> DataFrame:
        st = self.stats
        return spark.createDataFrame(
            [(st.products, st.priced, st.mean, st.sd, self.premium_count, self.ordinary_count)],
            "products bigint, priced bigint, price_mean double, price_sd double, premium_count bigint, ordinary_count bigint",
        )


def segment_checks(st: stats.PriceStats) -> list:
    """The non-empty and variance check rows, from statistics already
    collected (no further pass over the table)."""
    from pyspark.sql import Row

    def row(name, subject, actual, expected, passed):
        return Row(check_name=name, subject=subject, actual=actual, expected=expected, passed=passed)

    return [
        row("non_empty", "products_merged", float(st.products), 0.0, st.products > 0),
        row("variance", "products_merged.price", st.sd, 0.0, not st.constant),
    ]


def segment_wines(ctx: StageContext, enforce: bool = True) -> SegmentResult:
    """Score merged products by the z-score of their price and store the
    premium and ordinary segments.  An empty table or constant prices write
    no segment."""
    s = ctx
    merged = s.read("products_merged")
    st = stats.collect_price_stats(merged)
    checks = segment_checks(st)
    if any(not r["passed"] for r in checks):
        if enforce:
            quality.enforce(checks)
        return SegmentResult(st, None, None, checks)
    scored = stats.score_products(merged, st)
    premium, ordinary = stats.segment_split(scored)
    _, n_p = ctx.table("premium_wines", lambda: premium)
    _, n_o = ctx.table("ordinary_wines", lambda: ordinary)
    return SegmentResult(st, n_p, n_o, checks)


def export_checks(
    ctx: StageContext,
    expected_total: float | None = None,
    expected_premium: int | None = None,
    expected_ordinary: int | None = None,
) -> list:
    checks = []
    if expected_total is not None:
        checks.append(quality.check_total(ctx.read("total_revenue"), expected_total))
    if expected_premium is not None:
        checks.append(quality.check_row_count(ctx.read("premium_wines"), "premium_wines", expected_premium))
    if expected_ordinary is not None:
        checks.append(quality.check_row_count(ctx.read("ordinary_wines"), "ordinary_wines", expected_ordinary))
    return quality.union_checks(checks).collect() if checks else []


def publish_deliverables(ctx: StageContext, publish: TableStore, audit: Callable[[str], None] | None = None) -> dict[str, int]:
    """Write the report parts and the two CSV files into a fresh version of
    the ``deliverables`` entry of ``publish`` and commit it.

    Until the commit, readers keep seeing the previous deliverables whole; a
    stopped or failed publication leaves them untouched.  ``audit`` gets the
    written folder before the commit and raises to prevent it.  When this run
    has already published, nothing is written again.
    """
    s = ctx
    counts = {
        "summary": 4,
        "revenue_by_product": s.commit("revenue_by_product").rows,
        "premium_wines_csv": s.commit("premium_wines").rows,
        "ordinary_wines_csv": s.commit("ordinary_wines").rows,
    }
    done = publish.latest("deliverables")
    if ctx.run_tag is not None and "deliverables" not in ctx.always and done is not None and done.run_tag == ctx.run_tag:
        ctx.reused.append("deliverables")
        return counts
    rev = s.read("revenue_by_product")
    premium = s.read("premium_wines")
    ordinary = s.read("ordinary_wines")
    summary = kpi_summary(s.read("total_revenue"), rev, premium, ordinary)
    version, folder = publish.new_version("deliverables")
    write_report(summary, report_detail(rev), folder + "/report")
    delimited.write_csv(premium, folder + "/premium_wines.csv", price_order())
    delimited.write_csv(ordinary, folder + "/ordinary_wines.csv", price_order())
    if audit is not None:
        audit(folder)
    publish.commit("deliverables", version, ctx.run_tag, sum(counts.values()))
    return counts


def deliverables_folder(publish: TableStore) -> str | None:
    """Folder of the newest published deliverables, or None."""
    done = publish.latest("deliverables")
    return None if done is None else publish.location("deliverables", done.version)
