"""Exact top-k search by inner product with a KD-tree per shard of the vectors.

Each shard builds a tree by median splits along its widest dimension and
keeps the tight bounding box of every node. A query visits nodes in order of
the highest inner product that any point in their box could reach, and stops
once that bound falls below its kth best score. Every query first searches
one shard; the kth score found there travels with it to all other shards, so
most of their boxes are never opened.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF_ROWS = 512
_FOUND = "query_id bigint, id bigint, score double"


class KdTree:
    """Nodes over the rows of ``points``; children of node i are in ``kids[i]``."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.points, self.ids = points, ids
        self.low, self.high, self.kids, self.rows, self.least_id = [], [], [], [], []
        self._grow(np.arange(len(ids)), leaf_rows)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, rows: np.ndarray, leaf_rows: int) -> int:
        node = len(self.kids)
        inside = self.points[rows]
        low, high = inside.min(axis=0), inside.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.least_id.append(int(self.ids[rows].min()))
        self.kids.append(None)
        self.rows.append(rows)
        if len(rows) > leaf_rows:
            widest = int(np.argmax(high - low))
            half = len(rows) // 2
            order = np.argpartition(inside[:, widest], half)
            self.rows[node] = None
            self.kids[node] = (
                self._grow(rows[order[:half]], leaf_rows),
                self._grow(rows[order[half:]], leaf_rows),
            )
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product of each query with any point of each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(
        self, query: np.ndarray, own: int, bounds: np.ndarray, k: int, floor: float
    ) -> list[tuple[float, int]]:
        """The k best (score, id) at or above ``floor``; ties go to the smaller id."""
        best: list[tuple[float, int]] = []
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            full = len(best) == k
            kth = best[-1][0] if full else floor
            if -bound < kth:
                break
            if full and -bound == kth and self.least_id[node] > best[-1][1]:
                continue
            if self.kids[node]:
                for kid in self.kids[node]:
                    heapq.heappush(heap, (-bounds[kid], kid))
                continue
            rows = self.rows[node]
            scores = self.points[rows] @ query
            near = np.flatnonzero((scores >= kth) & (self.ids[rows] != own))
            if len(near):
                scores, ids = scores[near], self.ids[rows[near]]
                top = np.lexsort((ids, -scores))[:k]
                best += zip(scores[top].tolist(), ids[top].tolist())
                best = sorted(best, key=lambda x: (-x[0], x[1]))[:k]
        return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype("float64").reshape(len(column), -1)


def _searcher(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if len(vectors) and len(queries):
            ids = vectors["id"].to_numpy()
            # Rows that repeat an id count once.
            _, first = np.unique(ids, return_index=True)
            tree = KdTree(_matrix(vectors["vector"])[first], ids[first])
            asked = _matrix(queries["vector"])
            bounds = tree.bounds(asked)
            own, floors = queries["query_id"].to_numpy(), queries["floor"].to_numpy()
            for i, query in enumerate(asked):
                for score, id_ in tree.search(query, own[i], bounds[i], k, floors[i]):
                    found[0].append(own[i])
                    found[1].append(id_)
                    found[2].append(score)
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table(
            [pa.array(x, t) for x, t in zip(found, types)], names=["query_id", "id", "score"]
        )

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query, as an array kept small while combining.

    A query has at most k rows from each shard.
    """
    order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id")))
    return found.groupBy("query_id").agg(F.slice(order, 1, k).alias("best"))


def top_k_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_rows: int = 16_384,
    query_rows: int = 65_536,
) -> DataFrame:
    """``query_id, rank, id, score``: each query's k best ids by inner product.

    Both inputs have ``id bigint, vector array<double>`` without nulls (see
    ``with_usable_vectors``). A query is compared with the vectors of its own
    length and never finds its own id; ties go to the smaller id; a query with fewer than k candidates
    returns them all. Rows that repeat an id count once; rows without an id
    are left out. Vectors are dealt into shards of about ``shard_rows`` and
    queries into blocks of about ``query_rows``, so no task holds more than
    one of each.
    """
    vectors = vectors.select("id", "vector").filter("id is not null")
    # Renamed, so that Spark tells queries from vectors if both come from one table.
    asked = queries.filter("id is not null").select(
        F.col("id").alias("query_id"), F.col("vector").alias("vector")
    )
    asked = asked.dropDuplicates(["query_id"])
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / query_rows))

    def shard(col: str):
        return F.pmod(F.xxhash64(col), F.lit(shards)).cast("int")

    def spread(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Vectors of different lengths lie in different shards.
    keys = ["width", "shard", "block"]
    stored = vectors.withColumn("shard", shard("id")).withColumn("block", spread(blocks))
    stored = stored.withColumn("width", F.size("vector"))
    asked = asked.withColumn("block", F.pmod(F.hash("query_id"), F.lit(blocks)))
    asked = asked.withColumn("width", F.size("vector"))

    def run(wanted: DataFrame) -> DataFrame:
        return (
            stored.groupBy(*keys)
            .cogroup(wanted.groupBy(*keys))
            .applyInArrow(_searcher(k), _FOUND)
        )

    home = asked.withColumn("shard", shard("query_id"))
    found = run(home.withColumn("floor", F.lit(float("-inf"))))
    if shards > 1:
        first = _best(found, k)
        # A query with k results already has a kth score that the others must reach.
        kth = F.when(F.size("best") == k, -F.element_at("best", -1)["minus"])
        floors = first.select("query_id", kth.alias("floor"))
        others = (
            home.withColumn("vector", F.col("vector").alias("vector"))
            .join(floors, "query_id", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
            .withColumn("home", F.col("shard"))
            .withColumn("shard", spread(shards))
            .filter("shard <> home")
            .drop("home")
        )
        known = first.select("query_id", F.explode("best").alias("x")).select(
            "query_id", "x.id", (-F.col("x.minus")).alias("score")
        )
        found = known.unionByName(run(others))
    return _best(found, k).select("query_id", F.posexplode("best").alias("at", "x")).select(
        "query_id",
        (F.col("at") + 1).cast("int").alias("rank"),
        "x.id",
        (-F.col("x.minus")).alias("score"),
    )
