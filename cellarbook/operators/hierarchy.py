"""Resolve every post to the top post of its parent chain.

Pointer jumping: every unresolved node repeatedly replaces its pointer by its
pointer's pointer, so chains of any length resolve in about log2(length)
rounds, each one shuffle join.  Each round's state is checkpointed to the
shared checkpoint folder, which keeps the lineage short and lets a lost
executor recompute only the current round.  A node whose accumulated depth
exceeds the number of non-root nodes must be on a cycle (or lead into one)
and gets NULL root and depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.config import checkpoint_root
from cellarbook.operators.joins import lookup_join


def parent_edges(posts: DataFrame, node: str = "post_id", parent: str = "post_parent") -> DataFrame:
    """One row per distinct node with its parent: the smallest parent value
    that is not NULL, not 0 and names an existing node; NULL for roots."""
    ids = posts.select(node).distinct()
    cand = posts.where(F.col(parent).isNotNull() & (F.col(parent) != 0)).select(node, parent)
    valid = cand.join(ids.withColumnRenamed(node, parent), parent, "left_semi")
    chosen = valid.groupBy(node).agg(F.min(parent).alias("parent"))
    return ids.join(chosen, node, "left")


def root_posts(posts: DataFrame, node: str = "post_id", parent: str = "post_parent", max_rounds: int = 64) -> DataFrame:
    """``(post_id, root_post_id, depth)`` for every distinct post."""
    spark = posts.sparkSession
    checkpoint_root(spark)
    edges = parent_edges(posts, node, parent).checkpoint(eager=True)
    resolved = edges.where(F.col("parent").isNull()).select(
        F.col(node).alias("id"), F.col(node).alias("root"), F.lit(0).alias("depth")
    )
    pending = edges.where(F.col("parent").isNotNull()).select(
        F.col(node).alias("id"), F.col("parent").alias("ptr"), F.lit(1).alias("dist")
    )
    limit = pending.count()
    pieces = [resolved]
    cyclic = []
    rounds = 0
    while True:
        if rounds >= max_rounds:
            raise RuntimeError("parent chains did not resolve within the round limit")
        # Where each pointer leads: to a root (resolved) or to another pending node.
        targets = resolved.select(
            F.col("id").alias("t_id"), F.col("root").alias("t_root"), F.col("depth").alias("t_depth"),
            F.lit(None).cast("long").alias("t_ptr"), F.lit(None).cast("long").alias("t_dist"),
        ).unionByName(
            pending.select(
                F.col("id").alias("t_id"), F.lit(None).cast("long").alias("t_root"),
                F.lit(None).cast("int").alias("t_depth"), F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"),
            )
        )
        step = lookup_join(pending, targets, "ptr", "t_id").checkpoint(eager=True)
        done = step.where(F.col("t_root").isNotNull()).select(
            "id", F.col("t_root").alias("root"), (F.col("dist") + F.col("t_depth")).alias("depth")
        )
        moved = step.where(F.col("t_root").isNull()).select(
            "id", F.col("t_ptr").alias("ptr"), (F.col("dist") + F.col("t_dist")).alias("dist")
        )
        looping = moved.where(F.col("dist") > F.lit(limit))
        pending = moved.where(F.col("dist") <= F.lit(limit)).checkpoint(eager=True)
        resolved = resolved.unionByName(done)
        pieces.append(done)
        cyclic.append(looping.select("id"))
        rounds += 1
        if pending.isEmpty():
            break
        # Roots found so far; pending nodes only ever point at pending or resolved nodes.
        resolved = resolved.checkpoint(eager=True)
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    for c in cyclic:
        out = out.unionByName(c.select("id", F.lit(None).cast("long").alias("root"), F.lit(None).cast("int").alias("depth")))
    return out.select(
        F.col("id").alias("post_id"), F.col("root").alias("root_post_id"), F.col("depth").cast("int").alias("depth")
    )
