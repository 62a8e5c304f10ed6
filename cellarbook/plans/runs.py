"""Runnable jobs over a folder of extracts.

Every function here takes a ``SparkSession`` and the folder that holds the
``erp_products``, ``sku_links`` and ``web_posts`` Parquet extracts, and
returns the job's result as a DataFrame.  Jobs that store tables write them
as versioned named tables under the session's warehouse folder (see
``cellarbook.config.warehouse_root``) and return the rows as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook import schemas
from cellarbook.operators import analytics, clean, joins, quality, ranking, revenue, sales, stats
from cellarbook.sources.extracts import Extracts, read_extracts, read_sales
from cellarbook.sources.store import TableStore
from cellarbook.sources.store import stage_table as store_table


class Catalogue:
    """Lazily built DataFrames of one folder of extracts."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.raw: Extracts = read_extracts(spark, data_dir)

    @property
    def erp_clean(self) -> DataFrame:
        return clean.erp_clean(self.raw.erp)

    @property
    def liaison_clean(self) -> DataFrame:
        return clean.liaison_clean(self.raw.links)

    @property
    def web_clean(self) -> DataFrame:
        return clean.web_clean(self.raw.web)

    @property
    def merged(self) -> DataFrame:
        return joins.bridge_join(self.erp_clean, self.liaison_clean, self.web_clean)

    @property
    def revenue(self) -> DataFrame:
        return revenue.revenue_by_product(self.merged)

    def stats(self) -> stats.PriceStats:
        return stats.collect_price_stats(self.merged)

    def merged_once(self) -> DataFrame:
        """The merged catalogue computed once and checkpointed to the shared
        checkpoint folder, for jobs that pass over it twice (statistics, then
        scoring)."""
        from cellarbook.config import checkpoint_root

        checkpoint_root(self.spark)
        return self.merged.checkpoint(eager=True)

    def scored(self, require_valid: bool = True) -> DataFrame:
        """Segment rows of every merged product (premium flag included)."""
        merged = self.merged_once()
        st = stats.collect_price_stats(merged)
        if require_valid:
            stats.validate_for_scoring(st)
        return stats.score_products(merged, st)


def _store(spark: SparkSession) -> TableStore:
    return TableStore.default(spark, "tables")


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return store_table(_store(spark), name, df)


# --- keys and typing -------------------------------------------------------


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and normalised join keys of every link and web row."""
    raw = read_extracts(spark, data_dir)
    links = raw.links.select(
        F.lit("sku_links").alias("source"), "source_file", "source_row", F.col("id_web").alias("raw_key")
    )
    web = raw.web.select(
        F.lit("web_posts").alias("source"), "source_file", "source_row", F.col("sku").alias("raw_key")
    )
    from cellarbook.functions.keys import normalize_key as nk

    return links.unionByName(web).withColumn("key", nk("raw_key"))


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw web export cast to the clean types, row for row."""
    return clean.web_typed(read_extracts(spark, data_dir).web)


# --- clean tables ----------------------------------------------------------


def erp_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "erp_clean", Catalogue(spark, data_dir).erp_clean)


def liaison_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "liaison_clean", Catalogue(spark, data_dir).liaison_clean)


def web_without_missing_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_extracts(spark, data_dir)
    return _written(spark, "web_without_missing_sku", clean.web_without_missing_sku(raw.web))


def web_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "web_clean", Catalogue(spark, data_dir).web_clean)


# --- joins and revenue -----------------------------------------------------


def erp_link_join(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalogue(spark, data_dir)
    return joins.erp_link_join(c.erp_clean, c.liaison_clean)


def products_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "products_merged", Catalogue(spark, data_dir).merged)


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "revenue_by_product", Catalogue(spark, data_dir).revenue)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "total_revenue", revenue.total_revenue(Catalogue(spark, data_dir).revenue))


def top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_revenue(Catalogue(spark, data_dir).revenue)


# --- statistics and segments -----------------------------------------------


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_stats(Catalogue(spark, data_dir).merged)


def price_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalogue(spark, data_dir).scored().select("product_id", "price", "price_zscore")


def premium_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    premium, _ = stats.segment_split(Catalogue(spark, data_dir).scored())
    return _written(spark, "premium_wines", premium)


def ordinary_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    _, ordinary = stats.segment_split(Catalogue(spark, data_dir).scored())
    return _written(spark, "ordinary_wines", ordinary)


def top_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    premium, _ = stats.segment_split(Catalogue(spark, data_dir).scored())
    return ranking.top_premium(premium)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = analytics.with_revenue(Catalogue(spark, data_dir).scored())
    return analytics.kpi_summary_from_scored(scored)


def premium_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalogue(spark, data_dir)
    merged = c.merged_once()
    st = stats.collect_price_stats(merged)
    stats.validate_for_scoring(st)
    return analytics.premium_threshold_sweep(merged, st)


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = analytics.with_revenue(Catalogue(spark, data_dir).scored())
    return analytics.revenue_by_segment(scored)


def revenue_by_stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_by_stock_status(analytics.with_revenue(Catalogue(spark, data_dir).merged))


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.revenue_pareto(Catalogue(spark, data_dir).revenue)


def export_order(spark: SparkSession, data_dir: str) -> DataFrame:
    premium, ordinary = stats.segment_split(Catalogue(spark, data_dir).scored())
    return ranking.export_order(premium, ordinary)


# --- checks ----------------------------------------------------------------


def check_row_count(spark: SparkSession, data_dir: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Row-count checks of the three staged extracts against ``expected``
    (or the ``spark.cellarbook.expect.raw_*`` settings).  A table without an
    expectation is expected to hold the rows it has, which only documents the
    count."""
    from cellarbook.plans.reconcile import expectations_from_conf

    raw = read_extracts(spark, data_dir)
    frames = {"raw_erp": raw.erp, "raw_liaison": raw.links, "raw_web": raw.web}
    expected = dict(expected or expectations_from_conf(spark).row_counts or {})
    for k, v in frames.items():
        if k not in expected:
            expected[k] = v.count()
    return quality.union_checks([quality.check_row_count(frames[k], k, expected[k]) for k in frames])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = Catalogue(spark, data_dir).merged
    return quality.union_checks(
        [quality.check_unique(merged, "product_id", "products_merged"), quality.check_unique(merged, "sku", "products_merged")]
    )


def check_total(spark: SparkSession, data_dir: str, expected: float | None = None) -> DataFrame:
    """Total-revenue check against ``expected`` euros.  Without an
    expectation the computed total itself is expected, so the check then
    only fails when there is no revenue at all."""
    from cellarbook.plans.reconcile import expectations_from_conf

    total = revenue.total_revenue(Catalogue(spark, data_dir).revenue)
    if expected is None:
        expected = expectations_from_conf(spark).total_revenue
    if expected is None:
        value = total.first()["total_revenue"]
        expected = 0.0 if value is None else value
    return quality.check_total(total, expected)


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_non_empty(Catalogue(spark, data_dir).merged)


def check_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_variance(Catalogue(spark, data_dir).merged)


# --- profiles and diagnostics ----------------------------------------------


def inspect_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and missing-value counts per column of the three raw extracts."""
    from cellarbook.operators.profile import source_profile
    from cellarbook.sources.extracts import EXTRACT_TABLES, read_table

    parts = [source_profile(read_table(spark, data_dir, t), t) for t in EXTRACT_TABLES.values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def key_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.functions.keys import normalize_key as nk
    from cellarbook.operators.profile import key_distinct_counts as kdc

    raw = read_extracts(spark, data_dir)
    return kdc(
        [
            ("erp_products", "product_id", raw.erp, F.col("product_id")),
            ("sku_links", "product_id", raw.links, F.col("product_id")),
            ("sku_links", "id_web", raw.links, nk("id_web")),
            ("web_posts", "sku", raw.web, nk("sku")),
            ("web_posts", "post_id", raw.web, F.col("post_id")),
        ]
    )


def web_posts_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.operators.profile import web_posts_per_sku as per_sku

    return per_sku(read_extracts(spark, data_dir).web)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.operators.profile import duplicate_keys

    raw = read_extracts(spark, data_dir)
    return duplicate_keys(
        raw.erp, "erp_products", "product_id", ["onsale_web", "price", "stock_quantity", "stock_status"]
    ).unionByName(duplicate_keys(raw.links, "sku_links", "product_id", ["id_web"]))


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows left out by cleaning, written as a quarantine table."""
    from cellarbook.operators.diagnostics import cleaning_rejects as rejects

    raw = read_extracts(spark, data_dir)
    return _written(spark, "cleaning_rejects", rejects(raw.erp, raw.links, raw.web))


def unmatched_erp_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.operators.diagnostics import unmatched_erp_products as unmatched

    c = Catalogue(spark, data_dir)
    return unmatched(c.erp_clean, c.liaison_clean, c.web_clean)


def unmatched_web_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.operators.diagnostics import unmatched_web_skus as unmatched

    c = Catalogue(spark, data_dir)
    return unmatched(c.liaison_clean, c.web_clean)


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.operators.diagnostics import dangling_links as dangling

    c = Catalogue(spark, data_dir)
    return dangling(c.erp_clean, c.liaison_clean, c.web_clean)


def shared_sku_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.operators.diagnostics import shared_sku_products as shared

    return shared(Catalogue(spark, data_dir).merged)


def attachment_only_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.operators.diagnostics import attachment_only_matches as attachments

    return attachments(Catalogue(spark, data_dir).merged)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at every stage, from raw extracts to segments, in one job.

    Segment counts are NULL when segmentation would be refused (empty table
    or constant prices)."""
    c = Catalogue(spark, data_dir)
    merged = c.merged_once()
    st = stats.collect_price_stats(merged)
    refused = st.products == 0 or st.constant
    premium_flag = stats.threshold_flag(stats.zscore("price", st))
    stages_ = [
        ("raw_erp", c.raw.erp),
        ("raw_liaison", c.raw.links),
        ("raw_web", c.raw.web),
        ("erp_clean", c.erp_clean),
        ("liaison_clean", c.liaison_clean),
        ("web_without_missing_sku", clean.web_without_missing_sku(c.raw.web)),
        ("web_clean", c.web_clean),
        ("products_merged", merged),
        ("revenue_by_product", revenue.revenue_by_product(merged)),
    ]
    parts = [
        df.agg(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for i, (name, df) in enumerate(stages_)
    ]
    for i, (name, flag) in enumerate((("premium_wines", premium_flag), ("ordinary_wines", ~premium_flag))):
        n = F.lit(None).cast("long") if refused else F.count_if(flag)
        parts.append(merged.agg(F.lit(10 + i).alias("stage_order"), F.lit(name).alias("table_name"), n.alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("stage_order").cast("int"), "table_name", F.col("row_count").cast("long"))


# --- staged jobs, storage and deliverables ---------------------------------


RAW = ("raw_erp", "raw_liaison", "raw_web")
CLEAN = ("erp_clean", "liaison_clean", "web_without_missing_sku", "web_clean")
MERGED = ("products_merged", "revenue_by_product", "total_revenue")
SEGMENTS = ("premium_wines", "ordinary_wines")


def _job(spark: SparkSession, data_dir: str, *always: str):
    """Stage context, extracts and publication store of one run over
    ``data_dir``.  Tables that this run already committed are reused, but for
    those that the job writes itself (``always``)."""
    from cellarbook.plans.reconcile import Expectations, run_tag_for
    from cellarbook.plans.stages import StageContext

    extracts = read_extracts(spark, data_dir)
    tag = run_tag_for(extracts, Expectations())
    ctx = StageContext(TableStore.default(spark, "catalog"), tag, frozenset(always))
    return ctx, extracts, TableStore.default(spark, "deliverables")


def _expect(spark: SparkSession):
    from cellarbook.plans.reconcile import expectations_from_conf

    return expectations_from_conf(spark)


def stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the web export as raw_web twice; the second write replaces the
    first whole.  Returns the table as read back."""
    store = TableStore.default(spark, "staging")
    web = read_extracts(spark, data_dir).web
    store_table(store, "raw_web", web)
    return store_table(store, "raw_web", web)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.plans import stages

    ctx, extracts, _ = _job(spark, data_dir, *RAW)
    return stages.load_staging(ctx, extracts, _expect(spark).row_counts)


def clean_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.plans import stages

    ctx, extracts, _ = _job(spark, data_dir, *CLEAN)
    exp = _expect(spark)
    stages.load_staging(ctx, extracts, exp.row_counts)
    return stages.clean_sources(ctx, exp.row_counts)


def _through_merge(spark: SparkSession, data_dir: str, *always: str):
    from cellarbook.plans import stages

    ctx, extracts, publish = _job(spark, data_dir, *always)
    exp = _expect(spark)
    stages.load_staging(ctx, extracts, exp.row_counts)
    stages.clean_sources(ctx, exp.row_counts)
    merge = stages.merge_and_revenue(
        ctx, expected_rows=exp.count("products_merged"), expected_total=exp.total_revenue, enforce=False,
        expected_revenue_rows=exp.count("revenue_by_product"),
    )
    quality.enforce([row for row in merge.checks if row["check_name"] != "unique"])
    return ctx, publish, merge


def merge_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge report row.  Shared products or SKUs are reported in it; a
    count or total that differs from an explicit expectation raises."""
    _, _, merge = _through_merge(spark, data_dir, *MERGED)
    return merge.as_frame(spark)


def _through_segments(spark: SparkSession, data_dir: str, *always: str):
    from cellarbook.plans import stages

    ctx, publish, _ = _through_merge(spark, data_dir, *always)
    seg = stages.segment_wines(ctx, enforce=True)
    return ctx, publish, seg


def segment_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _through_segments(spark, data_dir, *SEGMENTS)
    return seg.as_frame(spark)


def export_deliverables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish report and CSV segments; one row per deliverable."""
    from cellarbook.plans import stages

    ctx, publish, _ = _through_segments(spark, data_dir, "deliverables")
    exp = _expect(spark)
    quality.enforce(
        stages.export_checks(
            ctx, exp.total_revenue, exp.count("premium_wines"), exp.count("ordinary_wines")
        )
    )
    counts = stages.publish_deliverables(ctx, publish)
    return spark.createDataFrame(list(counts.items()), "deliverable string, data_rows bigint")


def check_export(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.plans import stages
    from cellarbook.plans.reconcile import check_export as audit

    ctx, publish, _ = _through_segments(spark, data_dir)
    stages.publish_deliverables(ctx, publish)
    return audit(spark, stages.deliverables_folder(publish), ctx)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both segment CSV files and return the lines written."""
    from cellarbook.config import checkpoint_root
    from cellarbook.sources import delimited

    checkpoint_root(spark)

    ctx, publish, _ = _through_segments(spark, data_dir)
    version, folder = publish.new_version("csv_export")
    parts = []
    for seg in ("premium", "ordinary"):
        lines = delimited.csv_lines(ctx.read(f"{seg}_wines"), ranking.price_order()).checkpoint()
        delimited.write_lines(lines, f"{folder}/{seg}_wines.csv")
        parts.append(lines.select(F.lit(seg).alias("segment"), "line_no", "line"))
    publish.commit("csv_export", version, ctx.run_tag)
    return parts[0].unionByName(parts[1])


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report parts and return the detail part as written."""
    from cellarbook.sources.report import read_report_part, report_detail, write_report

    ctx, publish, _ = _through_segments(spark, data_dir)
    s = ctx
    rev = s.read("revenue_by_product")
    summary = analytics.kpi_summary(s.read("total_revenue"), rev, s.read("premium_wines"), s.read("ordinary_wines"))
    version, folder = publish.new_version("report")
    write_report(summary, report_detail(rev), folder)
    publish.commit("report", version, ctx.run_tag)
    return read_report_part(spark, folder, "revenue_by_product")


def reconcile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monthly reconciliation; returns its check rows.  When a
    blocking check fails nothing is published and the reported rows are
    returned."""
    from cellarbook.plans.reconcile import reconcile_catalog as reconcile

    return _checked(
        spark, lambda: reconcile(spark, read_extracts(spark, data_dir), *_roots(spark, "reconcile"), _expect(spark))
    )


def reconcile_workbooks(spark: SparkSession, erp: str, links: str, web: str, expected: dict[str, int] | None = None) -> DataFrame:
    """The whole monthly reconciliation from the merchant's three folders of
    workbooks.  ``expected`` holds the row counts of the raw ERP, link and web
    tables that the run has to find (keys ``erp``, ``links`` and ``web``)."""
    from cellarbook.plans.reconcile import Expectations
    from cellarbook.plans.reconcile import reconcile_catalog as reconcile
    from cellarbook.plans.stages import RAW_NAMES
    from cellarbook.sources.extracts import read_workbooks

    given = _expect(spark)
    counts = (given.row_counts or {}) | {RAW_NAMES[key]: rows for key, rows in (expected or {}).items()}
    extracts = read_workbooks(spark, erp, links, web)
    return _checked(spark, lambda: reconcile(spark, extracts, *_roots(spark, "workbooks"), Expectations(counts or None, given.total_revenue)))


def reconcile_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the reconciliation after its merge stage, start it again with the
    same inputs, and return the check rows of the completed run."""
    import uuid

    from cellarbook.plans.reconcile import reconcile_catalog as reconcile

    roots = _roots(spark, "restart")
    tag = "restart-" + uuid.uuid4().hex[:12]
    try:
        reconcile(spark, read_extracts(spark, data_dir), *roots, _expect(spark), run_tag=tag, stop_after="merge_and_revenue")
    except InterruptedError:
        pass
    return _checked(spark, lambda: reconcile(spark, read_extracts(spark, data_dir), *roots, _expect(spark), run_tag=tag))


def _roots(spark: SparkSession, name: str) -> tuple[str, str]:
    from cellarbook.config import join_path, warehouse_root

    base = join_path(warehouse_root(spark), name)
    return join_path(base, "tables"), join_path(base, "deliverables")


def _checked(spark: SparkSession, job) -> DataFrame:
    try:
        return job()
    except quality.CheckFailed as failed:
        return spark.createDataFrame([tuple(r) for r in failed.rows], schemas.CHECK_SCHEMA)


# --- approximations and post hierarchy -------------------------------------


def approx_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.functions.keys import normalize_key as nk
    from cellarbook.operators.approx import approx_distinct

    raw = read_extracts(spark, data_dir)
    return approx_distinct(
        [
            ("erp_products", "product_id", raw.erp, F.col("product_id")),
            ("sku_links", "id_web", raw.links, nk("id_web")),
            ("web_posts", "sku", raw.web, nk("sku")),
        ]
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.operators.approx import approx_quantiles

    return approx_quantiles(Catalogue(spark, data_dir).merged, "price")


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.functions.keys import normalize_key as nk
    from cellarbook.operators.approx import frequent_keys

    web = read_extracts(spark, data_dir).web.select(nk("sku").alias("sku"))
    return frequent_keys(web, "sku")


def attachment_root_post(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellarbook.operators.hierarchy import root_posts

    return root_posts(read_extracts(spark, data_dir).web.select("post_id", "post_parent"))


# --- upserts ---------------------------------------------------------------


def _upsert(spark: SparkSession, name: str, rows: DataFrame, prepare, keys, order, columns, batch_column="source_file") -> DataFrame:
    import uuid

    from cellarbook.config import join_path, warehouse_root
    from cellarbook.operators.upsert import replay_batches

    store = TableStore(spark, join_path(warehouse_root(spark), "upserts", uuid.uuid4().hex[:12]))
    return replay_batches(store, name, rows, batch_column, prepare, keys, order).select(*columns)


def erp_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ERP workbooks, in file order, into an initially empty clean
    ERP table; the newest row per product wins."""
    from pyspark.sql import types as T

    typed = T.StructType(schemas.ERP_CLEAN.fields + schemas.LINEAGE)

    def prepare(batch: DataFrame) -> DataFrame:
        return clean.typed_projection(clean.drop_null_keys(batch, "product_id"), typed)

    return _upsert(
        spark, "erp_clean", read_extracts(spark, data_dir).erp, prepare, ["product_id"],
        clean.newest_line_first(), schemas.ERP_CLEAN.fieldNames(),
    )


def liaison_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import types as T

    from cellarbook.functions.keys import normalize_key as nk

    typed = T.StructType(schemas.LIAISON_CLEAN.fields + schemas.LINEAGE)

    def prepare(batch: DataFrame) -> DataFrame:
        return clean.typed_projection(clean.drop_null_keys(batch, "product_id"), typed).withColumn("id_web", nk("id_web"))

    return _upsert(
        spark, "liaison_clean", read_extracts(spark, data_dir).links, prepare, ["product_id"],
        clean.newest_line_first(), schemas.LIAISON_CLEAN.fieldNames(),
    )


def web_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the web export files into the per-SKU best-post table; an
    incoming row displaces the held one only when it ranks strictly higher."""
    from cellarbook.streaming.best_post import keyed_posts

    return _upsert(
        spark, "web_clean", read_extracts(spark, data_dir).web, keyed_posts, ["clean_sku"],
        clean.best_post_order(), schemas.WEB_CLEAN.fieldNames(),
    )


def key_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link keys that miss the web shop only by case, a '.0' suffix or
    leading zeros, with the web SKU they would match."""
    from cellarbook.operators.diagnostics import key_repair_candidates as candidates

    c = Catalogue(spark, data_dir)
    return candidates(c.erp_clean, c.liaison_clean, c.web_clean)


def stock_value_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory value of the clean ERP products per stock status."""
    return analytics.stock_value_by_status(Catalogue(spark, data_dir).erp_clean)


def price_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, units and revenue of the reconciled catalogue per EUR 10
    price band."""
    return analytics.price_band_report(analytics.with_revenue(Catalogue(spark, data_dir).merged))


# --- dated sales -----------------------------------------------------------


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the merged catalogue, then read the columns that segmentation needs."""
    store = TableStore.default(spark, "scans")
    store.write("products_merged", Catalogue(spark, data_dir).merged)
    return store.scan("products_merged", schemas.SEGMENT_COLUMNS[:7])


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per calendar month, from dated order lines."""
    return sales.revenue_by_month(Catalogue(spark, data_dir).merged, sales.counted_lines(read_sales(spark, data_dir)))


def sales_counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web SKUs whose order lines and cumulative counter disagree."""
    return sales.sales_counter_gaps(Catalogue(spark, data_dir).web_clean, sales.counted_lines(read_sales(spark, data_dir)))


def reconcile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie every order line to the catalogue: counted lines are stored by month, all others in a quarantine table."""
    store = _store(spark)
    outcomes = store.write("sales_outcomes", sales.sales_outcomes(Catalogue(spark, data_dir).merged, read_sales(spark, data_dir)))
    every = store.read("sales_outcomes", outcomes.version)
    counted = store.write("sales_by_month", every.where("outcome = 'counted'").hint("rebalance", "month"), by=("month",))
    rejected = store.write("sales_quarantine", every.where("outcome <> 'counted'"))
    by_month = store.read("sales_by_month", counted.version) if counted.rows else every.limit(0)
    return by_month.withColumn("month", F.col("month").cast("date")).select(*every.columns).unionByName(store.read("sales_quarantine", rejected.version))


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each product's stock lasts at its sales of the past year."""
    return sales.stock_coverage(Catalogue(spark, data_dir).merged, sales.counted_lines(read_sales(spark, data_dir)))


def shop_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose web-sale flag contradicts their post's status."""
    c = Catalogue(spark, data_dir)
    return sales.shop_status_conflicts(joins.erp_link_join(c.erp_clean, c.liaison_clean), c.web_clean)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of SKUs in the same orders."""
    return sales.bought_together(sales.counted_lines(read_sales(spark, data_dir)))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the last twelve full months per SKU, beside what was sold."""
    from cellarbook.operators.forecast import demand_forecast as forecast
    from cellarbook.operators.forecast import first_month

    lines = sales.counted_lines(read_sales(spark, data_dir))
    start = first_month(lines)
    if start is None:
        return spark.createDataFrame([], "sku string, month date, forecast_units double, sold_units bigint")
    return forecast(lines, start)
