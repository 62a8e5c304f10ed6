"""The per-SKU best web post kept current from a stream of export files.

Each micro-batch is reduced to one row per normalised SKU and merged into the
state table under the survivor order of ``web_clean`` (product posts first,
latest modification, earliest export line).  The state table holds whole rows
with the line each came from, so the order is total: late rows are never
dropped, and the result does not depend on the micro-batch split or on the
arrival order of files.

Then the derived tables - revenue per product, running total, premium segment -
are rewritten from the state and the static ERP and link tables.  A merge
changes nothing when it is repeated, and a replayed batch runs through all its
writes again, so a stop between any two of them loses and repeats nothing, also
when a new checkpoint meets existing tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarbook import schemas
from cellarbook.functions.keys import normalize_key
from cellarbook.functions.money import cents
from cellarbook.operators import joins, revenue, stats
from cellarbook.operators.clean import best_post_order, keep_first, web_typed
from cellarbook.operators.upsert import merge_into
from cellarbook.sources.store import TableStore

STATE = "web_best_post"
REVENUE = "revenue_current"
TOTAL = "total_revenue_current"
PREMIUM = "premium_current"


def keyed_posts(raw_web: DataFrame) -> DataFrame:
    """Typed web rows with a non-NULL normalised SKU, lineage kept."""
    typed = web_typed(raw_web.withColumn("sku", normalize_key("sku"))).where(F.col("sku").isNotNull())
    return typed.withColumnRenamed("sku", "clean_sku").drop("post_id")


def _tag(batch_id: int) -> str:
    return f"batch-{batch_id:015d}"


@dataclass
class CatalogueStream:
    """Streaming reconciliation of web export files against static ERP and
    link tables (already cleaned)."""

    store: TableStore
    erp_clean: DataFrame | None = None
    liaison_clean: DataFrame | None = None

    def apply_batch(self, posts: DataFrame, batch_id: int) -> None:
        """Merge the keyed posts of a micro-batch into the state and publish what follows from it."""
        tag = _tag(batch_id)
        posts = keep_first(posts, ["clean_sku"], best_post_order()).persist()
        try:
            merge_into(self.store, STATE, posts, ["clean_sku"], best_post_order(), tag)
        finally:
            posts.unpersist()
        if self.erp_clean is not None and self.liaison_clean is not None:
            self._derive(tag)

    def _derive(self, tag: str) -> None:
        """Rewrite revenue, running total and premium segment from the state.

        The exact cent total and the first pass of the price statistics are
        metrics of the revenue write; their exact sums take one more pass, so
        the scores equal those of the batch segments.
        """
        web = self.store.read(STATE)
        merged = joins.bridge_join(self.erp_clean, self.liaison_clean, web)
        obs = Observation(f"stream_batch_{tag}_{uuid.uuid4().hex[:8]}")
        rev = revenue.revenue_by_product(merged).observe(
            obs, F.sum(cents("revenue")).alias("cents"), *stats.first_pass_metrics("price")
        )
        written = self.store.write(REVENUE, rev, tag)
        m = obs.get
        total = self.store.spark.createDataFrame(
            [(None if m["cents"] is None else m["cents"] / 100.0,)], "total_revenue double"
        )
        self.store.write(TOTAL, total, tag)
        # The same exact statistics as the batch segments: the first pass came
        # with the write, the exact sums take one pass over its rows.
        st = stats.finish_price_stats(self.store.read(REVENUE, written.version), m)
        scored = stats.score_products(merged, st)
        if st.products == 0 or st.constant or st.priced == 0:
            premium = scored.limit(0)
        else:
            premium, _ = stats.segment_split(scored)
        self.store.write(PREMIUM, premium, tag)

    def stage_static(self) -> None:
        """Write the static clean ERP and link tables once, so micro-batches
        join stored rows instead of re-deduplicating the raw extracts."""
        for name in ("erp_clean", "liaison_clean"):
            df = getattr(self, name)
            if df is not None:
                commit = self.store.latest(f"static_{name}")
                if commit is None:
                    commit = self.store.write(f"static_{name}", df)
                setattr(self, name, self.store.read(f"static_{name}", commit.version))

    def start(
        self,
        spark: SparkSession,
        source_dir: str,
        checkpoint_dir: str,
        max_files_per_trigger: int = 1,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Start the stream over the Parquet export files in ``source_dir``."""
        self.stage_static()
        stream = (
            spark.readStream.schema(schemas.RAW_WEB)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir)
        )
        writer = keyed_posts(stream).writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def best_posts(self) -> DataFrame:
        return self.store.read(STATE).select(*schemas.WEB_CLEAN.fieldNames())

    def revenue(self) -> DataFrame:
        return self.store.read(REVENUE)

    def total(self) -> DataFrame:
        return self.store.read(TOTAL)

    def premium(self) -> DataFrame:
        return self.store.read(PREMIUM)
