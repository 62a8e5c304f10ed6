"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the space again and again by the plane between two random
points.  A query walks all trees at once, always on from the branch whose plane
is nearest, until it has seen enough leaves; the vectors in these leaves are
then ranked by their exact cosine.  How many leaves are enough is measured on
the table itself, since it depends on its size and on how near neighbours are.
Most leaves hold nothing that is near enough: the vectors that the trees were
fitted to tell what a query finds at least, and only what reaches that moves on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.llm.tables import written
from cellarbook.llm.text import batched


class Forest:
    """Random-projection trees of equal depth, fitted to a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int, seed: int = 0) -> None:
        self.depth, self.trees = depth, trees
        random = np.random.default_rng(seed)
        self.planes = np.zeros((trees, 2**depth, sample.shape[1]))
        self.cuts = np.zeros((trees, 2**depth))
        for tree in range(trees):
            level = [np.arange(len(sample))]
            for node in range(1, 2**depth):
                rows = level[node - 1]
                pair = sample[random.choice(rows, 2)] if len(rows) else np.zeros((2, sample.shape[1]))
                plane = pair[0] - pair[1]
                if not plane.any():
                    plane = random.standard_normal(sample.shape[1])
                plane /= np.linalg.norm(plane)
                side = sample[rows] @ plane
                cut = float(np.median(side)) if len(rows) else 0.0
                self.planes[tree, node], self.cuts[tree, node] = plane, cut
                level += [rows[side < cut], rows[side >= cut]]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, as numbers that differ between trees."""
        out = np.empty((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            node = np.ones(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.planes[tree, node]) >= self.cuts[tree, node]
                node = 2 * node + side
            out[:, tree] = node + (tree << 32)
        return out

    def search(self, vector: np.ndarray, most: int) -> list[int]:
        """The `most` leaves that a walk through all trees reaches first, nearest planes first."""
        queue, found = [(0.0, tree, 1) for tree in range(self.trees)], []
        while queue and len(found) < most:
            away, tree, node = heapq.heappop(queue)
            while node < 2**self.depth:
                margin = float(self.planes[tree, node] @ vector - self.cuts[tree, node])
                near = 2 * node + (margin >= 0)
                heapq.heappush(queue, (max(away, abs(margin)), tree, near ^ 1))
                node = near
            found.append(node + (tree << 32))
        return found


class Floors:
    """What searches find at least, told by the vectors of a sample that are in the leaves they see."""

    def __init__(self, forest: Forest, sample: np.ndarray) -> None:
        self.forest, self.sample = forest, sample
        self.leaves = forest.leaves(sample) & 0xFFFFFFFF

    def __call__(self, vector: np.ndarray, leaves: list[int], most: int) -> float:
        """A cosine that `most` of the vectors in these leaves reach."""
        seen = np.zeros((self.forest.trees, 2 ** (self.forest.depth + 1)), bool)
        seen[np.array(leaves) >> 32, np.array(leaves) & 0xFFFFFFFF] = True
        cosines = (self.sample @ vector)[seen[np.arange(self.forest.trees), self.leaves].any(axis=1)]
        # A little less, since the order of a sum can change its last digits.
        return float(np.partition(cosines, -most)[-most]) - 1e-9 if len(cosines) >= most else -2.0


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _visits_needed(nodes: DataFrame, forest: Forest, probes: np.ndarray, units: np.ndarray, most: int, recall: float) -> int:
    """Leaves a search has to see to find the share `recall` of the `most` true neighbours of some probes; at most those of one tree.

    The true neighbours come from comparing the probes with all `nodes`; each
    task passes on only its nearest ones and the leaves they are in.
    """
    shared = nodes.sparkSession.sparkContext.broadcast((forest, probes, units))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, probes, units = shared.value
        scores, leaves = np.zeros((len(probes), 0)), np.zeros((len(probes), 0, forest.trees), np.int64)
        for batch in batches:
            if batch.num_rows:
                held = _unit(_matrix(batch["embedding"]))
                cosines = np.where(probes[:, None] == batch["node"].to_numpy(), -np.inf, units @ held.T)
                near = np.argsort(-cosines, axis=1)[:, :most]
                scores = np.hstack([scores, np.take_along_axis(cosines, near, 1)])
                leaves = np.hstack([leaves, forest.leaves(held[near.ravel()]).reshape(*near.shape, -1)])
                best = np.argsort(-scores, axis=1)[:, :most]
                scores, leaves = np.take_along_axis(scores, best, 1), np.take_along_axis(leaves, best[:, :, None], 1)
        found = ((probe, scores[probe, k], leaves[probe, k]) for probe, k in np.argwhere(scores > -np.inf).tolist())
        yield from batched(found, pa.schema([("probe", pa.int64()), ("score", pa.float64()), ("leaves", pa.list_(pa.int64()))]))

    found = nodes.select("node", F.col("embedding").cast("array<float>").alias("embedding")).mapInArrow(scan, "probe long, score double, leaves array<long>")
    nearest_first = Window.partitionBy("probe").orderBy(F.desc("score"))
    true = found.withColumn("turn", F.row_number().over(nearest_first)).where(F.col("turn") <= most).select("probe", "leaves").collect()
    whole = 2**forest.depth
    walks = [{leaf: k for k, leaf in enumerate(forest.search(unit, whole), 1)} for unit in units]
    needed = sorted(min(walks[row["probe"]].get(leaf, whole) for leaf in row["leaves"]) for row in true)
    return needed[min(int(recall * len(needed)), len(needed) - 1)] if needed else whole


def nearest(vectors: DataFrame, is_query: Column, most: int = 5, trees: int = 12, leaf: int = 128, recall: float = 0.95, sample: int = 20_000, probes: int = 200) -> DataFrame:
    """The `most` nearest other rows of each query by cosine: `query_id`, `rank` from 1, `vec_id`, `score`.

    The trees are fitted to at most `sample` vectors, and every vector is
    indexed.  A search sees as many leaves as it takes to find the share `recall`
    of the true neighbours of `probes` random vectors; where these are as many
    as one tree has, it reads that tree whole and is exact.  Equal vectors are searched and compared once and keep their
    smallest ids.  Ties go to the smaller id; fewer rows are returned where
    there are fewer.  Vectors that are null, zero, hold null or non-finite
    components, or differ in length from the first of the sample take no part.
    `vec_id` has to be unique and not null.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable).select("vec_id", "embedding", F.xxhash64("embedding").alias("node"), is_query.alias("asks"))
    order = Window.partitionBy("node").orderBy("vec_id")
    smallest = rows.select("node", "vec_id", "embedding").withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= most + 1)
    nodes = smallest.groupBy("node").agg(F.min_by("embedding", "turn").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids")).transform(written)
    drawn = nodes.orderBy(F.xxhash64("node")).select("node", F.col("embedding").cast("array<float>").alias("embedding")).limit(sample).toArrow().to_pylist()
    if not drawn:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    width = len(drawn[0]["embedding"])
    drawn = [row for row in drawn if len(row["embedding"]) == width]
    nodes = nodes.where(F.size("embedding") == width)
    fitted = _unit(np.array([row["embedding"] for row in drawn], np.float64))
    depth = min(max(0, int(np.ceil(np.log2(nodes.count() / leaf)))), int(np.log2(max(1, len(fitted) // 8))))
    grown = Forest(fitted, depth, trees)
    visits = _visits_needed(nodes, grown, np.array([row["node"] for row in drawn[:probes]]), fitted[:probes], most, recall) if depth else 1
    if visits >= 2**depth:
        grown.trees = trees = 1
    floors = vectors.sparkSession.sparkContext.broadcast(Floors(grown, fitted))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = floors.value.forest.leaves(_unit(_matrix(batch["embedding"])))
                for tree in range(trees):
                    yield pa.RecordBatch.from_arrays([pa.array(leaves[:, tree]), batch["node"], batch["embedding"], batch["first_id"]], ["leaf", "node", "embedding", "first_id"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def walked() -> Iterator[tuple]:
            for batch in batches:
                if batch.num_rows:
                    for node, vector, unit in zip(batch["node"].to_pylist(), batch["embedding"].to_pylist(), _unit(_matrix(batch["embedding"])), strict=True):
                        leaves = floors.value.forest.search(unit, visits)
                        least = floors.value(unit, leaves, most + 1)
                        yield from ((leaf, node, vector, least) for leaf in leaves)

        yield from batched(walked(), pa.schema([("leaf", pa.int64()), ("query", pa.int64()), ("embedding", pa.list_(pa.float32())), ("least", pa.float64())]))

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple] = [(), (), (), ()]
        if asked.num_rows and held.num_rows:
            cosines = _unit(_matrix(asked["embedding"])) @ _unit(_matrix(held["embedding"])).T
            first = held["first_id"].to_numpy()
            best = np.array([np.lexsort((first, -line))[: most + 1] for line in cosines])
            scores = np.take_along_axis(cosines, best, 1)
            near = scores >= asked["least"].to_numpy()[:, None]
            out = [asked["query"].to_numpy()[np.nonzero(near)[0]], held["node"].to_numpy()[best[near]], first[best[near]], scores[near]]
        return pa.table({"query": pa.array(out[0], pa.int64()), "node": pa.array(out[1], pa.int64()), "first_id": pa.array(out[2], pa.int64()), "score": pa.array(out[3], pa.float64())})

    indexed = nodes.select("node", F.col("embedding").cast("array<float>").alias("embedding"), F.col("ids")[0].alias("first_id")).mapInArrow(index, "leaf long, node long, embedding array<float>, first_id long")
    asking = rows.where("asks").select("node", "vec_id")
    walked = nodes.join(asking.select("node").distinct(), "node", "left_semi").select("node", F.col("embedding").cast("array<float>").alias("embedding")).mapInArrow(search, "leaf long, query long, embedding array<float>, least double")
    ranked = walked.groupBy("leaf").cogroup(indexed.groupBy("leaf")).applyInArrow(rank, "query long, node long, first_id long, score double")
    near = ranked.groupBy("query", "node").agg(F.max("score").alias("score"), F.first("first_id").alias("first_id"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first_id")
    kept = near.withColumn("turn", F.row_number().over(best)).where(F.col("turn") <= most + 1).join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("found"))
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    pairs = asking.select(F.col("node").alias("query"), F.col("vec_id").alias("query_id")).join(kept, "query").where("query_id <> found")
    return pairs.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= most).select("query_id", "rank", F.col("found").alias("vec_id"), "score")
