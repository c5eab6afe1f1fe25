"""Exact search for the vectors of highest integer inner product with each query.

The vectors are dealt over shards by nearness. In every shard a ball tree is searched by branch
and bound: nodes are opened in order of the highest inner product that their ball allows, until
no node can beat the k-th best score. A query first searches its own shard. With the k-th score
found there it goes on only to shards whose ball allows a better one, and skips most nodes there.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from paddock.llm.columns import add_by_batch, checkpointed, stored

#: Vectors in a leaf of a ball tree.
LEAF = 128
#: Vectors of a shard and queries of a block: what one task holds at a time.
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
#: Most vectors that others are grouped around. All workers hold them.
MOST_PIVOTS = 256

_FOUND = "query_id long, vec_id long, score long"


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray | None
    children: tuple[Node, ...] = ()


def build_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """Split at the median along the line between two far points until leaves are small."""
    points = vectors[rows].astype(np.float64)
    centre = points.mean(axis=0)
    distance = np.linalg.norm(points - centre, axis=1)
    radius = float(distance.max())
    if len(rows) <= LEAF or radius == 0:
        return Node(centre, radius, rows)
    one = points[distance.argmax()]
    other = points[np.linalg.norm(points - one, axis=1).argmax()]
    order = np.argsort(points @ (other - one), kind="stable")
    half = len(rows) // 2
    return Node(centre, radius, None, (build_tree(vectors, rows[order[:half]]), build_tree(vectors, rows[order[half:]])))


class BallTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        largest = float(np.abs(vectors).max(initial=0))
        # Doubles add integers exactly up to 2^53 and multiply matrices much faster.
        self.exact = np.float64 if largest**2 * vectors.shape[1] < 2**52 else np.int64
        self.vectors = vectors[order].astype(self.exact)
        self.root = build_tree(self.vectors, np.arange(len(ids)))

    def search(self, own_id: int, query: np.ndarray, k: int, floor: int | None) -> list[tuple[int, int]]:
        """The k best (score, id), ties to the smaller id, leaving out scores under `floor`."""
        length = float(np.linalg.norm(query.astype(np.float64)))
        query = query.astype(self.exact)

        def bound(node: Node) -> float:
            value = float(node.centre @ query) + node.radius * length
            return value + 1e-9 * (abs(value) + node.radius * length) + 1e-6

        best: list[tuple[int, int]] = []
        least = -np.inf if floor is None else floor
        queue = [(-bound(self.root), 0, self.root)]
        number = 1
        while queue and -queue[0][0] >= least:
            node = heapq.heappop(queue)[2]
            for child in node.children:
                heapq.heappush(queue, (-bound(child), number, child))
                number += 1
            if node.rows is None:
                continue
            scores = self.vectors[node.rows] @ query
            near = np.flatnonzero((scores >= least) & (self.ids[node.rows] != own_id))
            if len(near):
                found = [(int(scores[i]), int(self.ids[node.rows[i]])) for i in near[np.lexsort((self.ids[node.rows[near]], -scores[near]))[:k]]]
                best = sorted(best + found, key=lambda x: (-x[0], x[1]))[:k]
                if len(best) == k:
                    least = max(least, best[-1][0])
        return best


def _search_shard(k: int):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int]] = []
        if len(vectors) and len(queries):
            tree = BallTree(vectors["vec_id"].to_numpy(np.int64), np.stack(vectors["vector"].to_numpy()).astype(np.int64))
            floors = queries["floor"]
            for own, vector, floor in zip(queries["query_id"], queries["vector"], floors.where(floors.notna(), None), strict=True):
                found = tree.search(int(own), np.asarray(vector, np.int64), k, None if floor is None or floor != floor else int(floor))
                out += [(int(own), i, score) for score, i in found]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of every query, merged by a sort of at most k rows a shard."""
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(ranked.alias("best"))


def _matrices(pivots: list) -> dict[int, np.ndarray]:
    """The pivots by vector length, a matrix each."""
    lengths = sorted({len(p["vector"]) for p in pivots})
    return {n: np.array([p["vector"] for p in pivots if len(p["vector"]) == n], np.float64) for n in lengths}


def _nearest_pivot(pivots: dict[int, np.ndarray]):
    """The pivot each vector is nearest to, and how far away it is."""

    def run(batch: pa.RecordBatch) -> list[dict]:
        found = []
        for vector in batch.column(batch.schema.get_field_index("vector")).to_numpy(zero_copy_only=False):
            around = pivots.get(len(vector))
            gaps = np.linalg.norm(around - vector, axis=1) if around is not None else np.array([np.inf])
            found.append({"pivot": int(gaps.argmin()), "distance": float(gaps.min())})
        return found

    return run


def _promising(pivots: dict[int, np.ndarray], radii: dict[tuple[int, int], float]):
    """The pivots whose vectors may reach a query's floor."""

    def run(batch: pa.RecordBatch) -> list[list[int]]:
        found = []
        column = lambda name: batch.column(batch.schema.get_field_index(name))
        for vector, floor in zip(column("vector").to_numpy(zero_copy_only=False), column("floor").to_pylist(), strict=True):
            size = len(vector)
            kept = [pivot for length, pivot in radii if length == size]
            if floor is not None and size in pivots:
                radius = np.array([radii[size, pivot] for pivot in kept])
                reach = pivots[size][kept] @ vector + radius * np.linalg.norm(vector)
                kept = [pivot for pivot, best in zip(kept, reach * (1 + 1e-9 * np.sign(reach)) + 1e-6, strict=True) if best >= floor]
            found.append(kept)
        return found

    return run


def _search(candidates: DataFrame, queries: DataFrame, shard: list[str], k: int) -> DataFrame:
    """The k best candidates of each query in each shard it is sent to.

    A task holds a shard and a block of queries, so a shard with very many queries is copied.
    """
    blocks = queries.groupBy(shard).agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
    vectors = candidates.join(blocks, shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    asked = queries.join(blocks, shard).withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks").cast("int")).drop("blocks")
    keys = [*shard, "block"]
    return vectors.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(_search_shard(k), _FOUND)


def whole_vector(vector: Column) -> Column:
    """Whether a vector is there, is not empty and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def top_k_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best matches of every query row.

    `vectors` has columns vec_id and embedding; component x counts as floor(scale * x), so
    scores are exact whole numbers. Rows for which `is_query` holds are matched against all
    rows but those of their own id; ties go to the smaller vec_id. A query with fewer than k
    candidates gets them all.

    Vectors that are null, empty, or hold null, NaN or infinite components take no part, and
    vectors are compared only with those of the same length. A repeated row is a candidate
    each time it occurs; a repeated query is answered once. An empty table gives no rows.
    """
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where("vec_id is not null").where(whole_vector(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("vector"), is_query.alias("is_query")
    )
    wanted = min(MOST_PIVOTS, -(-rows.count() // SHARD_ROWS))
    pivots = _matrices(rows.select("vector", F.xxhash64("vec_id").alias("drawn")).orderBy("drawn").limit(wanted).collect())
    near = StructType().add("pivot", IntegerType()).add("distance", "double")
    placed = stored(add_by_batch(rows, "near", near, _nearest_pivot(pivots)).select("*", F.size("vector").alias("length"), "near.*"))

    # Vectors around one pivot fill as many shards as they need.
    counted = F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("parts")
    sizes = placed.groupBy("length", "pivot").agg(counted, F.max("distance").alias("radius")).collect()
    parts = rows.sparkSession.createDataFrame([(row["length"], row["pivot"], row["parts"]) for row in sizes], "length int, pivot int, parts int")
    shard = ["length", "pivot", "part"]
    dealt = placed.join(F.broadcast(parts), ["length", "pivot"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    candidates = dealt.select("vec_id", "vector", *shard)
    queries = stored(dealt.where("is_query").dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), "vector", *shard))

    # Each query searches its own shard; the k-th score found there is its floor elsewhere.
    first = checkpointed(_search(candidates, queries.withColumn("floor", F.lit(None).cast("long")), shard, k))
    found = first
    if sum(row["parts"] for row in sizes) > 1:
        floors = _best(first, k).select("query_id", (-F.get("best", F.lit(k - 1))["minus"]).alias("floor"))
        radii = {(row["length"], row["pivot"]): row["radius"] for row in sizes}
        asked = add_by_batch(queries.join(floors, "query_id", "left"), "pivots", ArrayType(IntegerType()), _promising(pivots, radii))
        away = (
            asked.select("query_id", "vector", "floor", "length", F.col("pivot").alias("own"), F.col("part").alias("own_part"), F.explode("pivots").alias("pivot"))
            .join(F.broadcast(parts), ["length", "pivot"])
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .where("pivot != own or part != own_part")
        )
        found = first.unionByName(_search(candidates, away.select("query_id", "vector", "floor", *shard), shard, k))
    return _best(found, k).select("query_id", F.posexplode("best").alias("place", "match")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("match.vec_id").alias("vec_id"), (-F.col("match.minus")).alias("score")
    )
