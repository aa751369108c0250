"""The vectors with the highest inner products for many queries at once, exactly, with k-d trees.

Median splits of a sample deal the vectors into shards by where they lie. Each shard
builds a k-d tree whose nodes know the tight box around their vectors. The highest
product that a query can reach in a box bounds what is below a node, so the tree is
searched from the most promising node on until no bound beats the k-th result.
A query first searches its own shard. Its k-th result then travels with it to
the other shards, and only to those whose boxes can beat it.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from .storage import materialise

#: Vectors of a shard and queries searched there in one task.
SHARD_ROWS, QUERY_ROWS = 1 << 13, 1 << 12
#: Vectors below which a tree isn't split, rows that shards are fitted on, and halvings of space at most.
LEAF_ROWS, SAMPLE_ROWS, MOST_SPLITS = 256, 20_000, 10
#: Vectors are scaled by this and rounded down to whole numbers.
SCALE = 64

VECTORS = "vec_id long, vector binary"
FOUND = "query_id long, vec_id long, score long"


class Tree:
    """A k-d tree: per node its box, smallest id, children and, in a leaf, its rows."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.low, self.high, self.least_id, self.below = [], [], [], []
        self._add(np.arange(len(ids)))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _add(self, rows: np.ndarray) -> int:
        own, node = self.points[rows], len(self.below)
        low, high = own.min(axis=0), own.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.least_id.append(int(self.ids[rows].min()))
        self.below.append(rows)
        if len(rows) > LEAF_ROWS:
            half = len(rows) // 2
            order = rows[np.argpartition(own[:, np.argmax(high - low)], half)]
            self.below[node] = self._add(order[:half]), self._add(order[half:])
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest product of each query with any point in each node's box."""
        return highest_products(queries, self.low, self.high)

    def best(self, query: np.ndarray, own_id: int, bounds: np.ndarray, k: int, to_beat: tuple[float, int]) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` ids and scores that beat ``to_beat``, a score and an id; of equal scores the smaller id wins."""
        ids, scores = np.array([], np.int64), np.array([])
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heappop(open_nodes)
            if -bound < to_beat[0]:
                break
            if -bound == to_beat[0] and self.least_id[node] >= to_beat[1]:
                continue
            below = self.below[node]
            if isinstance(below, tuple):
                for child in below:
                    heappush(open_nodes, (-bounds[child], child))
                continue
            new_ids, new = self.ids[below], self.points[below] @ query
            better = ((new > to_beat[0]) | (new == to_beat[0]) & (new_ids < to_beat[1])) & (new_ids != own_id)
            if better.any():
                ids, scores = np.concatenate([ids, new_ids[better]]), np.concatenate([scores, new[better]])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                if len(ids) == k:
                    to_beat = scores[-1], ids[-1]
        return ids, scores


def highest_products(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def matrix(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def median_splits(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Component and value at which each node of a full tree of shards splits; node n has children 2n and 2n + 1."""
    component, value = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
    node = np.ones(len(sample), np.int64)
    for at in range(1, 1 << depth):
        own = sample[node == at]
        if len(own):
            component[at] = np.argmax(own.max(axis=0) - own.min(axis=0))
            value[at] = np.median(own[:, component[at]])
        inside = node == at
        node[inside] = 2 * at + (sample[inside, component[at]] > value[at])
    return component, value


def shard_of(points: np.ndarray, splits: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    component, value = splits
    node = np.ones(len(points), np.int64)
    for _ in range(len(component).bit_length() - 1):
        node = 2 * node + (points[np.arange(len(points)), component[node]] > value[node])
    return node


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Ids with their vectors times ``scale``, rounded down, as doubles; without unusable and repeated rows."""

    def convert(batches):
        for batch in batches:
            ids, values = [], []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
                if vec_id is not None and vector and None not in vector:
                    array = np.floor(np.array(vector, np.float64) * scale)
                    if np.isfinite(array).all():
                        ids.append(vec_id)
                        values.append((array + 0.0).tobytes())  # no -0.0, which equals 0.0 but has other bytes
            yield pa.RecordBatch.from_pydict({"vec_id": pa.array(ids, pa.int64()), "vector": pa.array(values, pa.binary())})

    return embeddings.select("vec_id", "embedding").mapInArrow(convert, VECTORS).dropDuplicates()


def _boxes(shards: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, int]]:
    """Each shard's tight box and number of vectors; at most ``2 ** MOST_SPLITS`` shards."""
    schema = "shard long, low binary, high binary, n long"

    def merge(shard, low, high, n):
        for one in np.unique(shard):
            own = shard == one
            yield {"shard": int(one), "low": low[own].min(axis=0).tobytes(), "high": high[own].max(axis=0).tobytes(), "n": int(n[own].sum())}

    def partial(batches):
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch.column("vector").to_pylist())
                yield pa.RecordBatch.from_pylist(list(merge(batch.column("shard").to_numpy(), points, points, np.ones(len(points)))))

    def total(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(merge(table["shard"].to_numpy(), matrix(table["low"].to_pylist()),
                                               matrix(table["high"].to_pylist()), table["n"].to_numpy())))

    rows = shards.select("shard", "vector").mapInArrow(partial, schema).groupBy("shard").applyInArrow(total, schema).collect()
    return {r["shard"]: (np.frombuffer(r["low"]), np.frombuffer(r["high"]), r["n"]) for r in rows}


def _search(queries: DataFrame, shards: DataFrame, k: int, blocks: int) -> DataFrame:
    """Results of queries ``(vec_id, vector, shard, piece, least_score, least_id)`` in the pieces of shards they name.

    Queries of a piece are searched in blocks, each with a copy of the piece.
    """
    keys = ["shard", "piece", "block"]
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    copies = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.array([], np.int64),) * 3]
        if points.num_rows and asked.num_rows:
            tree = Tree(points["vec_id"].to_numpy(), matrix(points["vector"].to_pylist()))
            for part in asked.to_batches(max_chunksize=512):
                vectors = matrix(part.column("vector").to_pylist())
                beaten = zip(*(part.column(c).to_pylist() for c in ("vec_id", "least_score", "least_id")))
                for vector, bounds, (own_id, score, least_id) in zip(vectors, tree.bounds(vectors), beaten):
                    ids, scores = tree.best(vector, own_id, bounds, k, (-np.inf if score is None else score, least_id or 0))
                    found.append((np.full(len(ids), own_id), ids, scores.astype(np.int64)))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return copies.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, FOUND)


def highest_inner_products(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` highest integer inner products of each query vector with all other vectors.

    Components count as ``floor(64 * x)``. Queries are the rows whose ``vec_id`` is
    divisible by ``every``. Rows ``(query_id, rank, vec_id, score)``; of equal
    scores the smaller ``vec_id`` comes first, and a query has fewer rows only if
    there are fewer other vectors. Rows without an id take no part, nor do vectors
    that are null, empty or hold null or non-finite components. Fully repeated rows are one.
    Of an id's different vectors all are candidates, the first in byte order is the query.
    Scores are exact up to 2**53. All vectors must have one length. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    usable = materialise(whole_vectors(embeddings), "whole-vectors")
    # Of equal vectors only k + 1 can be among anyone's results: ties go to the smallest ids, and one may be the query itself.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = materialise(usable.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy"), "candidates")
    n = candidates.count()
    queries = usable.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    depth = min(MOST_SPLITS, max(0, (n // SHARD_ROWS).bit_length()))
    sample = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    splits = median_splits(matrix([r[0] for r in sample]), depth)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("shard", pa.array(shard_of(matrix(batch.column("vector").to_pylist()), splits)))

    shards = candidates.mapInArrow(place, VECTORS + ", shard long")
    boxes = _boxes(shards)
    pieces = {shard: -(-size // (2 * SHARD_ROWS)) for shard, (_, _, size) in boxes.items()}
    count = F.create_map(*(F.lit(x) for item in pieces.items() for x in item))
    piece = F.pmod(F.xxhash64("vec_id"), F.coalesce(count[F.col("shard")], F.lit(1))).cast("int").alias("piece")
    shards = materialise(shards.select("*", piece), "shards")
    home = materialise(queries.mapInArrow(place, VECTORS + ", shard long").select("*", piece), "queries")
    blocks = max(1, -(-home.count() // QUERY_ROWS))

    nothing_yet = {"least_score": F.lit(None).cast("long"), "least_id": F.lit(None).cast("long")}
    near = materialise(_search(home.withColumns(nothing_yet), shards, k, blocks), "near")
    last = near.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.count("*").alias("n"), F.min(F.struct("score", (-F.col("vec_id")).alias("id"))).alias("last")).where(F.col("n") >= k).select(
        "vec_id", F.col("last.score").alias("least_score"), (-F.col("last.id")).alias("least_id"))
    names = list(boxes)
    low, high = (np.array([boxes[s][i] for s in names]) for i in (0, 1))

    def spread(batches):
        """Each query once for every further piece that can hold something better."""
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                bounds = highest_products(matrix(part.column("vector").to_pylist()), low, high)
                least = np.array([-np.inf if s is None else s for s in part.column("least_score").to_pylist()])
                own = zip(part.column("shard").to_pylist(), part.column("piece").to_pylist())
                rows = [(i, names[s], p) for i, home_piece in enumerate(own) for s in np.flatnonzero(bounds[i] >= least[i]).tolist()
                        for p in range(pieces[names[s]]) if (names[s], p) != home_piece]
                if rows:
                    row, shard, piece = zip(*rows)
                    sent = part.select(["vec_id", "vector", "least_score", "least_id"]).take(pa.array(row))
                    yield sent.append_column("shard", pa.array(shard, pa.int64())).append_column("piece", pa.array(piece, pa.int32()))

    further = home.join(last, "vec_id", "left").select("vec_id", "vector", "shard", "piece", "least_score", "least_id").mapInArrow(
        spread, VECTORS + ", least_score long, least_id long, shard long, piece int")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.union(_search(further, shards, k, blocks)).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
