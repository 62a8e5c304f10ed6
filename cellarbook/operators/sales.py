"""Dated order lines of the web shop: corrections, months, counters, stock and baskets.

Sums are taken per SKU before anything is joined, so the placeholder SKU that
many lines carry reaches each join as one row (or one row a month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.config import checkpoint_root
from cellarbook.functions.keys import normalize_key
from cellarbook.functions.money import cents, euros_from_cents, round_half_away
from cellarbook.operators.clean import keep_first, newest_line_first


def counted_lines(sales: DataFrame) -> DataFrame:
    """The valid order lines: of lines exported again, the newest; with the SKU normalised."""
    return keep_first(sales, ["order_id", "order_line"], newest_line_first()).withColumn("sku", normalize_key("sku"))


def month_of(c: str) -> Column:
    """First day of the calendar month, as the time is written."""
    return F.trunc(F.col(c).cast("date"), "month")


def units(condition: Column | None = None) -> Column:
    """Sum of quantities; a missing one counts 0 and a return is negative."""
    quantity = F.coalesce("quantity", F.lit(0))
    return F.sum(quantity if condition is None else F.when(condition, quantity).otherwise(0))


def revenue_by_month(merged: DataFrame, lines: DataFrame) -> DataFrame:
    """Units, revenue and its change against the calendar month before, per month with a sale of a merged product.

    Revenue is rounded to cents per product and month and summed exactly.  Lines
    without a date form a row without a month, which has no change.
    """
    sold = lines.where("sku is not null").groupBy("sku", month_of("ordered_at").alias("month")).agg(units().alias("units"))
    priced = sold.join(merged.select("sku", "price"), "sku")
    months = priced.groupBy("month").agg(F.sum("units").alias("units"), F.sum(cents(round_half_away(F.col("price") * F.col("units")))).alias("cents"))
    # Each month also reports its revenue to the next one, which spares a join of the months with themselves.
    own = F.struct("month", "units", F.col("cents"), F.lit(None).cast("long").alias("before"))
    to_next = F.struct(F.add_months("month", 1).alias("month"), F.lit(None).cast("long").alias("units"), F.lit(None).cast("long").alias("cents"), F.col("cents").alias("before"))
    told = months.select(F.explode(F.when(F.col("month").isNull(), F.array(own)).otherwise(F.array(own, to_next))).alias("m")).select("m.*")
    joined = told.groupBy("month").agg(*[F.max(c).alias(c) for c in ("units", "cents", "before")]).where("units is not null")
    return joined.select("month", "units", euros_from_cents("cents").alias("revenue"), euros_from_cents(F.col("cents") - F.col("before")).alias("change"))


def sales_counter_gaps(web: DataFrame, lines: DataFrame) -> DataFrame:
    """SKUs whose order lines do not add up to the shop's counter, from one aggregation over both."""
    sold = lines.select("sku", F.coalesce("quantity", F.lit(0)).alias("sold"), F.lit(None).cast("int").alias("counter"))
    counters = web.select(F.col("clean_sku").alias("sku"), F.lit(None).cast("long").alias("sold"), F.col("total_sales").alias("counter"))
    both = sold.unionByName(counters).where("sku is not null").groupBy("sku").agg(F.sum("sold").alias("sold_units"), F.max("counter").alias("total_sales"))
    return both.withColumn("gap", F.coalesce("sold_units", F.lit(0)) - F.coalesce("total_sales", F.lit(0))).where("gap <> 0")


def sales_outcomes(merged: DataFrame, sales: DataFrame) -> DataFrame:
    """Every order line with what became of it: superseded, no_sku, unknown_sku or counted.

    A counted line appears once for each merged product of its SKU, with price
    and revenue; the others once, without.
    """
    newest = F.max(F.struct("source_file", "source_row")).over(Window.partitionBy("order_id", "order_line"))
    marked = sales.withColumn("superseded", F.struct("source_file", "source_row") < newest).withColumn("sku", normalize_key("sku")).withColumn("month", month_of("ordered_at"))
    settled = F.when(F.col("superseded"), "superseded").when(F.col("sku").isNull(), "no_sku")
    marked = marked.withColumn("outcome", settled)
    nothing = [F.lit(None).cast(kind).alias(c) for c, kind in (("product_id", "long"), ("price", "double"))]
    # Only lines whose SKU decides go through the join, so missing SKUs do not gather in one task.
    looked_up = marked.where("outcome is null").join(merged.select("sku", "product_id", "price"), "sku", "left")
    looked_up = looked_up.withColumn("outcome", F.when(F.col("product_id").isNull(), "unknown_sku").otherwise("counted"))
    every = looked_up.unionByName(marked.where("outcome is not null").select("*", *nothing))
    return every.select("source_file", "source_row", "order_id", "order_line", "outcome", "sku", "product_id", "month", "quantity", "price", round_half_away(F.col("price") * F.col("quantity")).alias("revenue"))


def stock_coverage(merged: DataFrame, lines: DataFrame, days: int = 365) -> DataFrame:
    """Days that each product's stock lasts at its sales of the last `days` days before the newest order line."""
    last = lines.agg(F.max("ordered_at").cast("string").alias("last")).first()["last"]
    recent = F.col("ordered_at") > F.lit(last).cast("timestamp_ntz") - F.expr(f"INTERVAL '{days}' DAY")
    sold = lines.where("sku is not null").groupBy("sku").agg(F.max(F.when(F.col("quantity") > 0, F.col("ordered_at"))).alias("last_sold"), units(recent).alias("units_sold"))
    kept = merged.select("product_id", "sku", "stock_quantity").join(sold, "sku", "left").withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
    left = F.when(F.col("units_sold") > 0, F.lit(float(days)) * F.col("stock_quantity") / F.col("units_sold"))
    return kept.select("product_id", "sku", "stock_quantity", "last_sold", "units_sold", left.alias("days_left"))


def shop_status_conflicts(linked: DataFrame, web: DataFrame) -> DataFrame:
    """Linked products for sale but not published (hidden), or published though not for sale (shown)."""
    posts = web.select(F.col("clean_sku").alias("sku"), "post_status")
    published = F.coalesce(F.col("post_status") == "publish", F.lit(False))
    conflict = F.when((F.col("onsale_web") == 1) & ~published, "hidden").when((F.col("onsale_web") == 0) & published, "shown")
    judged = linked.where("onsale_web in (0, 1)").withColumnRenamed("id_web", "sku").join(posts, "sku").withColumn("conflict", conflict)
    return judged.where("conflict is not null").select("product_id", "sku", "onsale_web", "post_status", "stock_quantity", "conflict")


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of SKUs that an order holds together, with the orders of both and of each, and the lift over chance."""
    checkpoint_root(lines.sparkSession)
    baskets = lines.where("sku is not null and quantity > 0").select("order_id", "sku").distinct().checkpoint()
    orders = baskets.agg(F.count_distinct("order_id").alias("n")).first()["n"]
    single = baskets.groupBy("sku").agg(F.count("*").alias("orders"))
    a, b = baskets.withColumnRenamed("sku", "sku_a"), baskets.withColumnRenamed("sku", "sku_b")
    pairs = a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders"))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("sku").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}")), f"sku_{side}")
    lift = F.col("orders").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
