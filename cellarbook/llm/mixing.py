"""Mixing sources to target weights by capped water-filling.

Every source gets its share of the words to take; a source whose share exceeds
what its maximum of epochs offers is held there, and the excess goes to the
others by weight until all fit.  A target of 1.4 times a source's words takes
every document once and a seeded sample of them, worth 0.4 times the words,
once more.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.llm.tables import written

WORD = r"[^ \t-\r]+"


def cycled_weights(sources: list[str | None], weights: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights dealt in turn to the sources in code point order, null last."""
    return {s: weights[k % len(weights)] for k, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def capped_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, epochs: float) -> dict[str | None, float]:
    """Words to take from each source: `total` by weight, none above `epochs` times its size."""
    targets, free, left = {}, {s for s in sizes if weights[s] > 0}, float(total)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] >= epochs * sizes[s]}
        if not full:
            return {s: 0.0 for s in sizes} | targets | {s: unit * weights[s] for s in free}
        targets |= {s: epochs * sizes[s] for s in full}
        left -= sum(epochs * sizes[s] for s in full)
        free -= full
    return {s: 0.0 for s in sizes} | targets


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, share: float = 1.5, epochs: float = 2.0, seed: int = 0, slices: int = 4096, spare: int = 256) -> DataFrame:
    """How often to take each document: its columns `doc_id`, `source`, `size`, `source_size`, `target`, `taken` words and `copies`.

    Sources share `share` times all words by `weights` (default: 5, 2, 1 in
    turn), each at most `epochs` times.  Documents are taken whole.  The extra
    sample of a source is drawn in an order seeded by `seed`: whole slices of
    that order while they fit, then of the slice that does not and the `spare`
    documents behind it each one that still fits, so hardly a word is missing
    from the target.  Only one row per source passes through the driver.

    A null text has size 0 and is taken as often as its source is in full; a
    null source is a source of its own; repeated rows are taken alike.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), order.alias("order")).withColumn("slice", F.pmod("order", F.lit(slices)).cast("int")).transform(written)
    by_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sizes = {row["source"]: row["words"] for row in by_slice.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = capped_targets(sizes, weights or cycled_weights(list(sizes)), share * sum(sizes.values()), epochs)
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(t), int(t // sizes[s]) if sizes[s] else 0, t - t // sizes[s] * sizes[s] if sizes[s] else 0.0) for s, t in targets.items()],
        "of string, source_size long, target double, whole int, extra double",
    )
    until = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    reached = by_slice.withColumn("until", until).join(plan, F.col("source").eqNullSafe(F.col("of")))
    over = F.col("until") > F.col("extra")
    edges = reached.groupBy("of", "source_size", "target", "whole", "extra").agg(
        F.coalesce(F.min(F.when(over, F.col("slice"))), F.lit(slices)).alias("edge"), F.coalesce(F.max(F.when(~over, F.col("until"))), F.lit(0)).alias("filled")
    )
    dealt = sized.join(edges, F.col("source").eqNullSafe(F.col("of")))
    after = Window.partitionBy("source").orderBy("order", "doc_id")
    behind = dealt.where(F.col("slice") > F.col("edge")).withColumn("place", F.row_number().over(after)).where(F.col("place") <= spare)
    pool = dealt.where(F.col("slice") == F.col("edge")).withColumn("place", F.lit(0)).unionByName(behind).withColumn("room", F.col("extra") - F.col("filled"))
    chosen = pool.where(F.col("size") > 0).select("source", "doc_id", "size", "place", "order", "room").groupBy("source").applyInPandas(_fill, "chosen long").distinct()
    once_more = (F.col("slice") < F.col("edge")) | F.col("chosen").isNotNull()
    mixed = dealt.join(chosen, F.col("doc_id") == F.col("chosen"), "left").withColumn("copies", F.col("whole") + once_more.cast("int"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def _fill(pool: pd.DataFrame) -> pd.DataFrame:
    """In seeded order, the documents that still fit into the room left."""
    left, taken = pool["room"].iloc[0], []
    for row in pool.sort_values(["place", "order", "doc_id"]).itertuples():
        if row.size <= left:
            left -= row.size
            taken.append(row.doc_id)
    return pd.DataFrame({"chosen": taken}, dtype="int64")


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it; further columns may have any name."""
    times = mix.groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    copies = F.explode(F.sequence(F.lit(1), "copies"))
    return rows.join(times, F.col("doc_id").eqNullSafe(F.col("of"))).select("row", copies).select("row.*")
