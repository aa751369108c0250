"""A quality classifier trained by two views that teach each other.

One view sees a document's text, the other what its page says about it: source,
language and size. Each is a logistic model fitted to labelled documents. Round
by round both label the pool documents they are surest of, and each learns from
the other's labels. Held-out labels then calibrate the two views and weigh them
against each other.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from .word_encoding import batch_rows, text_groups

#: Labelled documents to learn from, and unlabelled ones to exchange labels on, at most.
LABELLED_ROWS, POOL_ROWS = 20_000, 20_000
ROUNDS = 5
#: Probability from which a view's label is passed on, and documents it may label each round.
CONFIDENT, EXCHANGED = 0.97, 1000
METADATA_BUCKETS = 64

#: A class for every byte: letters by case, digits, single marks, white space, and bytes beyond ASCII.
BYTE_CLASS = np.full(256, 11, np.uint8)
for _class, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c",
                                 b"\n", b".", b",;:", b"!?", b"#$%&*+=@^_~\\/", b"|<>[]{}()", b"'\"`-"]):
    BYTE_CLASS[list(_bytes)] = _class
CLASSES = 12


def text_features(text: bytes) -> np.ndarray:
    """What the text view sees: pairs of neighbouring byte classes, repetition of words and lines, word length."""
    classes = BYTE_CLASS[np.frombuffer(text, np.uint8)].astype(np.int64)
    pairs = np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=CLASSES * CLASSES) if len(classes) > 1 else np.zeros(CLASSES ** 2)
    words, lines = text.split(), text.split(b"\n")
    n = len(words)
    return np.concatenate([np.sqrt(pairs / max(1, len(classes))), [
        len(set(words)) / max(1, n) ** 0.9, len(set(lines)) / len(lines), min(len(text) / max(1, n), 50) / 10, np.log1p(n) / 10]])


def metadata_features(source: str | None, lang: str | None, size: int | None) -> np.ndarray:
    """What the page view sees: source and language by hash, and the stated size."""
    features = np.zeros(METADATA_BUCKETS + 2)
    for name, value in (("source", source), ("lang", lang)):
        features[zlib.crc32(f"{name}={value}".encode("utf-8")) % METADATA_BUCKETS] += 1
    features[-2:] = np.log1p(max(0, size or 0)) / 10, size is None
    return features


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 25) -> np.ndarray:
    """Weights, the constant last, by Newton's method with a small quadratic penalty."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) / len(y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the text view, the page view, and of their calibrated combination."""

    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def probability(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Probability of good quality, for rows of features."""
        views = np.stack([logit(text, self.text), logit(page, self.page)], axis=1)
        return 1 / (1 + np.exp(-logit(views, self.combined)))


def co_train(text: np.ndarray, page: np.ndarray, labels: np.ndarray, pool_text: np.ndarray, pool_page: np.ndarray,
             rounds: int = ROUNDS) -> QualityModel:
    """Fit both views by exchanging labels on the pool, then calibrate and combine them on every fourth labelled row."""
    held = np.arange(len(labels)) % 4 == 3
    if len(np.unique(labels[held])) < 2 or len(np.unique(labels[~held])) < 2:
        held = np.zeros(len(labels), bool)  # too few labels to hold any back
    views = [text, page]
    pools = [pool_text, pool_page]
    taught: list[dict[int, float]] = [{}, {}]  # pool rows each view has been taught by the other

    def fitted(view: int) -> np.ndarray:
        rows = list(taught[view])
        return fit_logistic(np.vstack([views[view][~held], pools[view][rows]]),
                            np.concatenate([labels[~held], [taught[view][r] for r in rows]]))

    for _ in range(rounds):
        weights = [fitted(0), fitted(1)]
        for view in (0, 1):
            p = 1 / (1 + np.exp(-logit(pools[view], weights[view])))
            sure = np.flatnonzero(np.maximum(p, 1 - p) >= CONFIDENT)
            sure = sure[np.argsort(-np.abs(p[sure] - 0.5), kind="stable")]
            new = [r for r in sure.tolist() if r not in taught[1 - view]][:EXCHANGED]
            taught[1 - view].update((r, float(p[r] > 0.5)) for r in new)
    weights = [fitted(0), fitted(1)]
    rows = held if held.any() else ~held
    both = np.stack([logit(v[rows], w) for v, w in zip(views, weights)], axis=1)
    return QualityModel(weights[0], weights[1], fit_logistic(both, labels[rows], penalty=1e-3))


COLUMNS = ("source", "lang", "n_chars", "text")


def _views(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Both views of rows of ``COLUMNS``."""
    return (np.array([text_features((row[-1] or "").encode("utf-8")) for row in rows]),
            np.array([metadata_features(*row[:3]) for row in rows]))


def _sampled(docs: DataFrame, ids: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both views and the labels of a bounded set of documents, computed on the executors."""

    def extract(batches):
        for group in text_groups(batch_rows(batches, "label", *COLUMNS)):
            text, page = _views([row[1:] for row in group])
            yield pa.RecordBatch.from_pydict({"label": pa.array([row[0] for row in group], pa.int32()),
                                              "views": [v.tobytes() for v in np.hstack([text, page]).astype("<f4")]})

    # The ids are limited by their callers, so they fit every executor.
    chosen = docs.join(F.broadcast(ids), "doc_id").select("label", *COLUMNS)
    rows = chosen.mapInArrow(extract, "label int, views binary").collect()
    width = CLASSES ** 2 + 4 + METADATA_BUCKETS + 2
    views = np.frombuffer(b"".join(r["views"] for r in rows), "<f4").astype(np.float64).reshape(-1, width)
    order = np.lexsort(views.T[:3])  # the same model whatever order tasks end in
    labels = np.array([r["label"] for r in rows], np.float64)
    return views[order, :CLASSES ** 2 + 4], views[order, CLASSES ** 2 + 4:], labels[order]


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit the model on at most ``LABELLED_ROWS`` labelled and ``POOL_ROWS`` other documents, chosen by hash.

    None if the labels are not of both kinds.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("label"))
    order = F.xxhash64("doc_id", F.lit("train"))
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
    taught = _sampled(docs, ids.join(known, "doc_id").orderBy(order, "doc_id").limit(LABELLED_ROWS))
    if len(np.unique(taught[2])) < 2:
        return None
    others = ids.join(known, "doc_id", "left_anti").orderBy(order, "doc_id").limit(POOL_ROWS)
    return co_train(*taught, *_sampled(docs, others.withColumn("label", F.lit(0)))[:2])


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality``, the probability that a document is good, and ``kept``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 poor) of some
    documents. Those with a probability of at least 0.5 are kept, null and empty
    texts never. Every row is scored by itself, also where ids repeat or are
    missing. Without labels of both kinds ``quality`` is null and every text is
    kept. Columns of ``docs`` named like the two new ones are replaced.
    """
    docs = docs.drop("quality", "kept")
    model = train_quality_model(docs, labels)

    def score(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = list(zip(*(part.column(c).to_pylist() for c in COLUMNS)))
                quality = model.probability(*_views(rows)) if model else np.ones(len(rows))
                kept = (quality >= 0.5) & np.array([bool(row[-1]) for row in rows])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(quality, pa.float64(), mask=np.full(len(rows), model is None)), pa.array(kept)],
                    [*part.schema.names, "quality", "kept"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields]).add("quality", "double").add("kept", "boolean"))
