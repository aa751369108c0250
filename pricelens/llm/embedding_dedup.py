"""Near-duplicate vectors through learnt binary codes.

Iterative quantisation turns vectors into balanced codes of one bit per
dimension. Several hash tables each take some bits of the codes, so vectors
that agree in all bits of one table meet in a bucket. There they are compared by
cosine with their original values. Sampled vectors with partners right at the
least cosine tell how many tables it takes for nearly all pairs to meet. Large
buckets are cut into blocks that are compared pair by pair in separate tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .components import components
from .storage import materialise

#: Rows on which the rotation is learnt, and the steps of learning.
SAMPLE_ROWS, STEPS = 20_000, 30
#: Vectors of a bucket that are compared in one go.
BLOCK_ROWS = 2048
#: Share of pairs right at the least cosine that have to meet, the vectors on which that is measured, and the most tables.
LEAST_RECALL, TRIED_ROWS, MOST_TABLES = 0.97, 4000, 64


def learn_rotation(vectors: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation whose signs are the codes with the least quantisation error."""
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    projected = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
        rotation = (u @ v).T
    return mean, axes @ rotation


def choose_tables(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray, n_rows: int, least_cosine: float) -> list[np.ndarray]:
    """Bits of the code that each hash table takes.

    Tables take as many bits as leave about half a block of ``n_rows`` in a
    bucket, or fewer where ``MOST_TABLES`` would not bring enough pairs together.
    ``vectors`` are others than the rotation was learnt on, which it fits better.
    """
    rng = np.random.default_rng(2)
    vectors = np.unique(vectors[:TRIED_ROWS], axis=0)
    aside = rng.normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partners = least_cosine * vectors + math.sqrt(max(0.0, 1 - least_cosine ** 2)) * aside
    differ = ((vectors - mean) @ rotation > 0) != ((partners - mean) @ rotation > 0)
    n_bits = len(mean)
    width = min(n_bits, 30, max(0, math.ceil(math.log2(2 * n_rows / BLOCK_ROWS))))
    while True:  # without bits all vectors meet
        tables, left = [], []
        met = np.zeros(len(vectors), bool)
        while len(tables) < MOST_TABLES and met.mean() < LEAST_RECALL:
            if len(left) < width:
                left = rng.permutation(n_bits)
            tables.append(left[:width])
            left = left[width:]
            met |= ~differ[:, tables[-1]].any(axis=1)
        if met.mean() >= LEAST_RECALL:
            return tables
        width -= 1


def unit_vectors(values: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(values), np.float32).reshape(len(values), -1).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(embeddings: DataFrame) -> DataFrame:
    """Ids with vectors that have a direction, as 32-bit floats; other lengths than the commonest raise an error later."""

    def check(batches):
        for batch in batches:
            ids, values = [], []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
                if vec_id is None or not vector or None in vector:
                    continue
                array = np.array(vector, np.float32)
                if np.isfinite(array).all() and array.any():
                    ids.append(vec_id)
                    values.append(array.tobytes())
            yield pa.RecordBatch.from_pydict({"vec_id": pa.array(ids, pa.int64()), "vector": pa.array(values, pa.binary())})

    return embeddings.select("vec_id", "embedding").mapInArrow(check, "vec_id long, vector binary").dropDuplicates()


def _compare(ids: np.ndarray, vectors: np.ndarray, pieces: np.ndarray, table: int, sides: np.ndarray, least: float):
    """Links of one pair of blocks that no earlier table has found: rows, their counts, and their groups."""
    alike = vectors @ vectors.T >= least
    if sides.any() and not sides.all():
        alike &= sides[:, None] != sides[None, :]
    alike &= ids[:, None] != ids[None, :]
    near = np.flatnonzero(alike.any(axis=1))
    alike, ids, pieces = alike[np.ix_(near, near)], ids[near], pieces[near]
    for earlier in range(table):
        alike &= pieces[:, earlier, None] != pieces[None, :, earlier]
    counts = alike.sum(axis=1)
    rows = np.flatnonzero(counts)
    alike, groups = alike[np.ix_(rows, rows)], ids[rows]
    while len(rows):
        lowest = np.minimum(groups, np.where(alike, groups[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lowest == groups).all():
            break
        groups = lowest
    return ids[rows], counts[rows], groups


def near_duplicate_vectors(embeddings: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Each vector's ``n_links``, ``component_id`` and ``kept``.

    A link is a pair with a cosine of at least ``least_cosine``, computed in
    double precision, that meets in a hash table, as at least 97 % of pairs right at
    that cosine and more of the closer ones do; ``component_id`` is the smallest
    ``vec_id`` that links reach. Vectors that are null, zero, or hold a
    null or non-finite component link with nothing, nor do rows without an id.
    Rows that repeat an id are one vector. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    usable = materialise(_usable(embeddings), "vectors")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").collect()
    if not sample:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                                 F.lit(True).alias("kept"))
    sample = unit_vectors([r[0] for r in sample])
    half = len(sample) // 2
    mean, rotation = learn_rotation(sample[half:])
    tables = choose_tables(sample[:half + 1], mean, rotation, usable.count(), least_cosine)

    def encode(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            bits = (unit_vectors(batch.column("vector").to_pylist()) - mean) @ rotation > 0
            pieces = np.stack([bits[:, taken] @ (1 << np.arange(len(taken))) for taken in tables], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces.tolist(), pa.list_(pa.int32()))],
                                             ["vec_id", "vector", "pieces"])

    coded = materialise(usable.mapInArrow(encode, "vec_id long, vector binary, pieces array<int>"), "codes")
    entries = coded.select("vec_id", F.posexplode("pieces").alias("table", "piece"))
    buckets = entries.groupBy("table", "piece").agg(F.count("*").alias("n")).where("n > 1").select(
        "table", "piece", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    # Every row goes to each pair of blocks that its own block is part of.
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = (coded.select("*", F.posexplode("pieces").alias("table", "piece")).join(buckets, ["table", "piece"])
             .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("table", "piece", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "vec_id", "vector", "pieces"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4

    def link(table: pa.Table) -> pa.Table:
        keys = np.stack([table[c].to_numpy() for c in ("table", "piece", "low", "high")])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        cuts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True]]))
        found = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                rows = table.take(pa.array(order[a:b]))
                sides = rows["block"].to_numpy() != keys[2, a]
                found.append(_compare(rows["vec_id"].to_numpy(), unit_vectors(rows["vector"].to_pylist()),
                                      np.array(rows["pieces"].to_pylist()), int(keys[0, a]), sides, least_cosine))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.array([], np.int64)] * 3
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["vec_id", "n", "near"])

    links = materialise(dealt.groupBy(F.pmod(F.xxhash64("table", "piece", "low", "high"), F.lit(parts)))
                        .applyInArrow(link, "vec_id long, n long, near long"), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = components(links.select(F.col("vec_id").alias("a"), F.col("near").alias("b"))).select(
        F.col("node").alias("vec_id"), "component")
    component = F.coalesce("component", "vec_id")
    return embeddings.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
