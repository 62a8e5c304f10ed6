"""Groups of similar sets from shared buckets, without listing the pairs within a group."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.llm.tables import written
from cellarbook.llm.text import mix


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root` for every end of the edges (`a`, `b`); connected nodes share a root.

    Each round every node joins its smallest neighbour, and the joined nodes
    form a smaller graph, until no edge is left.  Nodes are hashes, so their
    order is random: a star is joined in one round, and any other graph in a
    number of rounds in the order of the logarithm of its nodes.
    """
    graph = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct().transform(written)
    labels = None
    while not graph.isEmpty():
        both = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("node"), F.least("near", "a").alias("root")).transform(written)
        if labels is None:
            labels = joined
        else:
            moved = joined.select(F.col("node").alias("root"), F.col("root").alias("moved"))
            labels = labels.join(moved.hint("merge"), "root", "left").select("node", F.coalesce("moved", "root").alias("root"))
        for end in "ab":
            graph = graph.join(joined.select(F.col("node").alias(end), F.col("root").alias(f"to_{end}")).hint("merge"), end)
        graph = graph.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).where("a <> b").distinct().transform(written)
    return labels if labels is not None else graph.select(F.col("a").alias("node"), F.col("b").alias("root"))


def shared_buckets(entries: DataFrame) -> DataFrame:
    """The rows (`bucket`, `node`) of buckets that hold at least two nodes, and each bucket's smallest node as `first`."""
    whole = Window.partitionBy("bucket")
    return entries.withColumn("first", F.min("node").over(whole)).withColumn("last", F.max("node").over(whole)).where("first <> last").select("bucket", "node", "first").distinct()


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) whose sets have at least `percent` of their union in common.

    `sets` has `node`, its number of items `n`, and its `items`.  Where these
    are only those of some part of the universe, the pairs left are the ones
    that do not differ too much already there, so none that is similar goes.
    """
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("items").alias(f"items_{side}")), side)
    near = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    differ = F.size("items_a") + F.size("items_b") - 2 * F.size(F.array_intersect("items_a", "items_b"))
    return pairs.where(near).where((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def size_classes(percent: int, largest: int) -> list[int]:
    """Smallest sizes of the classes that sets of up to `largest` items fall into."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * (400 - percent) // 300))
    return bounds


@lru_cache(maxsize=4096)
def rarest(n: int, percent: int) -> list[tuple[int, int, int]]:
    """For every class of sizes that a set similar to one of `n` items can have: how many of its rarest items count, a salt for both classes, and the side."""
    bounds = size_classes(percent, n * 100 // percent)
    own, found = bisect_right(bounds, n) - 1, []
    for other in range(bisect_right(bounds, -(-n * percent // 100)) - 1, len(bounds) - 1):
        overlap = -(-percent * (n + bounds[other]) // (100 + percent))
        found.append((min(n, n - overlap + 1), min(own, other) << 32 | max(own, other), 2 if own == other else int(own < other)))
    return found


def rare_keys(n: int, shared: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys of a set of `n` items by its rarest ones, `shared` being those that other sets hold too, rarest first.

    Two sets that have `overlap` items in common share one of the first
    `n - overlap + 1` of each.  The least overlap depends on the other's size,
    so there is a key for every class of sizes that a similar set can have.
    Comes with the side of the bucket that the set is on: 0 for sets larger than
    those it is compared with, 1 for smaller ones, and 2 among sets of one class.
    """
    classes = rarest(n, percent)
    counts = [max(0, count - (n - len(shared))) for count, _, _ in classes]
    salts, sides = np.array([salt for _, salt, _ in classes], np.uint64), np.array([side for _, _, side in classes], np.int32)
    return mix(np.concatenate([shared[:count] for count in counts]) ^ np.repeat(salts, counts)), np.repeat(sides, counts)


def rare_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Candidate buckets (`bucket`, `node`, `side`) by rare items, and how much `apart` from the others a set is."""
    items = sets.select("node", "n", F.explode("items").alias("item"))
    held = items.groupBy("item").agg(F.count("*").alias("held")).where("held > 1").transform(written)
    ranked = items.join(held, "item").repartition("node").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("held", "item"))).alias("shared"), (-F.sum(F.log("held")) / F.first("n")).alias("apart"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [rare_keys(row["n"], np.array(row["shared"], np.int64).view(np.uint64), percent) for row in part.select(["n", "shared"]).to_pylist()]
                sizes = [len(keys) for keys, _ in found]
                keys, sides = map(np.concatenate, zip(*found, strict=True))
                columns = keys.view(np.int64), np.repeat(part["node"].to_numpy(), sizes), sides, np.repeat(part["apart"].to_numpy(), sizes)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["bucket", "node", "side", "apart"])

    return ranked.select("node", "n", "shared.item", "apart").withColumnRenamed("item", "shared").mapInArrow(keyed, "bucket long, node long, side int, apart double")


def several_groups(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of buckets whose nodes are in different groups, with each node's group as `root`.

    Where entries have a `side`, a bucket needs nodes on both or on the common one.
    """
    grouped = entries.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    whole = Window.partitionBy("bucket")
    several = F.min("root").over(whole) < F.max("root").over(whole)
    if "side" in entries.columns:
        several &= (F.min("side").over(whole) < F.max("side").over(whole)) | (F.col("side") == 2)
    return grouped.withColumn("several", several).where("several").drop("several")


def one_of_alike(entries: DataFrame) -> DataFrame:
    """The entries without buckets that hold the same nodes as another one."""
    held = entries.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "side").cast("decimal(20)")).alias("sum"), F.bit_xor(F.xxhash64("side", "node")).alias("xor"))
    return entries.join(held.groupBy("n", "sum", "xor").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket", "left_semi")


def similar_groups(entries: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, sketches: DataFrame | None = None) -> DataFrame:
    """`node` and `root` of all nodes linked to another, given candidate buckets.

    First every node is compared with the smallest node of each of its
    buckets, which settles most groups in as many comparisons as they have
    members.  Where the other nodes of a bucket are still in several groups,
    they get new buckets by their rarest items: texts that only share a passage,
    or that each differ from a common original, do not meet there.  In these
    every node is compared with the one nearest to the others, and then those
    still in different groups with each other, so no link between groups is lost.
    `sets_of` returns `node`, `n` and `items` for a table of nodes; `sketches`
    has the same columns with the items of a part of the universe, and spares
    fetching the sets of pairs that differ too much in it.
    """
    members = shared_buckets(entries).transform(written)
    stars = members.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    if sketches is not None:
        stars = similar(stars, sketches.join(members.select("node").distinct(), "node", "left_semi"), percent)
    stars = stars.transform(written)
    compared = sets_of(stars.select(F.col("a").alias("node")).union(stars.select("b")).distinct()).transform(written)
    links = similar(stars, compared, percent).transform(written)
    groups = components(links)

    open_nodes = several_groups(members.where("node <> first").select("bucket", "node"), groups).select("node").distinct()
    if sketches is None:  # then every node has been compared, so its set is at hand
        sets = compared.join(open_nodes, "node", "left_semi").dropDuplicates(["node"]).transform(written)
    else:
        sets = sets_of(open_nodes).transform(written)
    entries = several_groups(rare_buckets(sets, percent), groups).transform(written)
    centre = F.min(F.struct("apart", "node", "root")).over(Window.partitionBy("bucket"))
    stars = entries.withColumn("centre", centre).where("root <> centre.root").select(F.col("centre.node").alias("a"), F.col("node").alias("b"))
    links = links.unionByName(similar(stars.distinct(), sets, percent)).transform(written)
    groups = components(links)

    left = several_groups(entries.select("bucket", "node", "side"), groups).transform(written).transform(one_of_alike).transform(written)
    ends = [left.select("bucket", F.col("node").alias(end), F.col("root").alias(f"root_{end}"), F.col("side").alias(f"side_{end}")) for end in "ab"]
    pairs = ends[0].join(ends[1], "bucket").where("root_a < root_b and (side_a <> side_b or side_a = 2)").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = similar(pairs.distinct(), sets, percent).transform(written)
    return groups if more.isEmpty() else components(links.unionByName(more))
