"""Long passages that recur anywhere in a corpus, found with suffix arrays and removed but for their first copy.

A suffix array of the whole corpus is never built. Every stretch of ``length``
bytes has an anchor, the ``GRAM``-byte string in it with the smallest hash, so
equal stretches have equal anchors. A bitmap of recurring anchors leaves only text that may occur more than once.
Stretches in a row with one anchor form a region; of equal regions all but the
first are repeats as a whole. Where regions with one anchor differ, their
suffixes are sorted, and a stack scan of common prefixes gives the maximal
repeats with all their occurrences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from . import sketch
from .hashing import mix, span_hashes
from .storage import materialise
from .word_encoding import batch_rows, text_groups

REGIONS = "anchor long, region long, doc_id long, text_key long, start int, size int"
SPANS = "doc_id long, text_key long, start int, size int"
#: Stands for a missing ``doc_id`` inside the operator; it sorts first, as nulls do.
NO_ID = -(1 << 63)
#: The position's bits in the keys whose smallest value picks an anchor.
PLACE = np.uint64((1 << 25) - 1)
#: Stretches that start in one part of a long text; few enough for positions to fit and for memory.
PART_STRETCHES = 1 << 20


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest key of every ``width`` consecutive ones."""
    n = len(keys) - width + 1
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


class Stretches:
    """All stretches of ``length`` bytes in some texts: where they start, their anchors and documents."""

    def __init__(self, texts: list[bytes], length: int):
        self.length, gram = length, length // 2
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts])
        self.begins = np.cumsum(sizes) - sizes
        owned = np.maximum(sizes - length + 1, 0)
        self.starts = np.repeat(self.begins - np.cumsum(owned) + owned, owned) + np.arange(owned.sum())
        self.owners = np.repeat(np.arange(len(texts)), owned)
        if not len(self.starts):
            self.anchors = self.starts
            self.anchor_hashes = np.array([], np.uint64)
            return
        at = np.arange(len(self.data) - gram + 1)
        hashes = span_hashes(self.data, at, at + gram)
        least = window_minima(hashes & ~PLACE | at.astype(np.uint64), length - gram + 1)[self.starts]
        self.anchors = (least & PLACE).astype(np.int64)
        # The smallest hashes crowd at the low end; mixed again they fill a bitmap evenly.
        self.anchor_hashes = mix(hashes[self.anchors] + np.uint64(1))

    def first_of_anchor(self) -> np.ndarray:
        return np.concatenate([[True], self.anchors[1:] != self.anchors[:-1]])[:len(self.anchors)]


def _parts(rows, length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Texts as bytes, long ones in parts with their offset; each stretch lies in exactly one part."""
    for doc_id, text_key, text in rows:
        data = (text or "").encode("utf-8")
        for at in range(0, max(1, len(data) - length + 1), PART_STRETCHES):
            yield doc_id, text_key, at, data[at:at + PART_STRETCHES + length - 1]


def _stretches(batches, length: int):
    """Groups of ``(doc_id, text_key, offset, part)`` with their stretches."""
    for group in text_groups(_parts(batch_rows(batches, "doc_id", "text_key", "text"), length), 300_000):
        yield group, Stretches([part for *_, part in group], length)


def _regions(docs: DataFrame, length: int, anchor_path: str, with_content: bool) -> DataFrame:
    """Regions: all stretches in a row that share one of the given anchors, with a hash of their text.

    ``with_content`` adds the text itself, once per task for equal regions.
    """

    def find(batches):
        [bits] = sketch.load(anchor_path)
        sent: dict[tuple[int, int], tuple] = {}
        for group, every in _stretches(batches, length):
            heads = np.flatnonzero(every.first_of_anchor() | np.diff(every.owners, prepend=-1).astype(bool))
            tails = np.append(heads[1:], len(every.starts)) - 1
            known = sketch.recurs(bits, every.anchor_hashes[heads])
            heads, tails = heads[known], tails[known]
            if not len(heads):
                continue
            first, last, owner = every.starts[heads], every.starts[tails] + length, every.owners[heads]
            columns = [every.anchor_hashes[heads].view(np.int64), span_hashes(every.data, first, last).view(np.int64),
                       np.array([row[0] for row in group])[owner], np.array([row[1] for row in group])[owner],
                       (first - every.begins[owner] + np.array([row[2] for row in group])[owner]).astype(np.int32), (last - first).astype(np.int32)]
            content = None
            if with_content:
                new = []
                for i, key in enumerate(zip(*(c.tolist() for c in columns[:5]))):
                    if key[:2] not in sent or key[2:] < sent[key[:2]]:
                        sent[key[:2]] = key[2:]
                        new.append(i)
                columns = [c[new] for c in columns]
                raw = every.data.tobytes()
                content = [raw[x:y] for x, y in zip(first[new].tolist(), last[new].tolist())]
            arrays = [pa.array(c) for c in columns] + ([pa.array(content, pa.binary())] if with_content else [])
            yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in schema.split(", ")])

    schema = REGIONS + ", content binary" * with_content
    return docs.mapInArrow(find, schema)


def common_prefixes(ordered: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row shares with the row before it."""
    same = ordered[1:] == ordered[:-1]
    return np.concatenate([[0], np.where(same.all(axis=1), ordered.shape[1], same.argmin(axis=1))])


def maximal_repeats(texts: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Repeats of at least ``length`` bytes that cannot be extended to the left in all their places.

    Yields ``(size, [(text, start), ...])`` with every occurrence. The suffix
    array holds suffixes of at least ``length`` bytes. A stack of open intervals
    follows their common prefixes. An interval is reported when its suffixes are
    preceded by different bytes, or one of them by none.
    """
    longest = max(map(len, texts), default=0)
    data = np.zeros((len(texts), 2 * longest), np.uint8)
    for i, text in enumerate(texts):
        data[i, :len(text)] = np.frombuffer(text, np.uint8) + 1  # no byte of UTF-8 is 255
    owner = np.repeat(np.arange(len(texts)), [max(0, len(t) - length + 1) for t in texts])
    start = np.concatenate([np.arange(max(0, len(t) - length + 1)) for t in texts]) if texts else owner
    if len(owner) < 2:
        return
    suffixes = data[owner[:, None], start[:, None] + np.arange(longest)]
    order = np.argsort(suffixes.view(f"S{longest}").ravel(), kind="stable")
    shared = common_prefixes(suffixes[order])
    # A suffix ends with its text, where the padding of two rows is no common text.
    remaining = np.array([len(t) for t in texts])[owner] - start
    shared[1:] = np.minimum(shared[1:], np.minimum(remaining[order][1:], remaining[order][:-1]))
    before = np.where(start > 0, data[owner, np.maximum(start - 1, 0)].astype(int), -1)[order].tolist()
    places = list(zip(owner[order].tolist(), start[order].tolist()))
    depths = shared.tolist() + [0]
    stack: list[list] = []  # common prefix, first row, byte before all rows (None: they differ)

    def joined(a: int | None, b: int | None) -> int | None:
        return a if a == b and a != -1 else None

    # Rows that share less than ``length`` with both neighbours open and close nothing.
    near = np.flatnonzero((shared >= length) | (np.append(shared[1:], 0) >= length) | (np.insert(shared[:-1], 0, 0) >= length))
    for i in [i for i in near.tolist() if i] + [len(depths) - 1]:
        depth = depths[i]
        first, left = i - 1, before[i - 1]
        while stack and stack[-1][0] > depth:
            size, first, inner = stack.pop()
            left = joined(inner, left)
            if left is None:
                yield size, places[first:i]
        if depth >= length:
            if stack and stack[-1][0] == depth:
                stack[-1][2] = joined(stack[-1][2], left)
            else:
                stack.append([depth, first, left])


def merged_spans(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Spans ``(doc_id, text_key, start, size)`` that cover the same bytes without overlapping."""
    merged: list[tuple[int, int, int, int]] = []
    for doc_id, text_key, start, size in sorted(set(spans)):
        if merged and merged[-1][:2] == (doc_id, text_key) and start <= merged[-1][2] + merged[-1][3]:
            begin = merged[-1][2]
            merged[-1] = doc_id, text_key, begin, max(merged[-1][3], start + size - begin)
        else:
            merged.append((doc_id, text_key, start, size))
    return merged


def _scan(table: pa.Table, length: int) -> pa.Table:
    """Spans of one part's regions that start earlier in another of them."""
    earliest: dict[tuple[int, bytes], tuple] = {}
    for anchor, content, *place in zip(*(table[c].to_pylist() for c in ("anchor", "content", "doc_id", "text_key", "start"))):
        key = anchor, content
        earliest[key] = min(earliest.get(key, tuple(place)), tuple(place))
    rows = sorted((anchor, *place, content) for (anchor, content), place in earliest.items())
    several = Counter(row[0] for row in rows)
    rows = [row for row in rows if several[row[0]] > 1]
    found, at = [], 0
    while at < len(rows):  # a few hundred regions at a time, never parting those of one anchor
        upto = at + 1
        while upto < len(rows) and (upto - at < 500 or rows[upto][0] == rows[upto - 1][0]):
            upto += 1
        chunk, at = rows[at:upto], upto
        spans = []
        for size, occurrences in maximal_repeats([r[4] for r in chunk], length):
            places = [(chunk[i][1], chunk[i][2], chunk[i][3] + offset) for i, offset in occurrences]
            first = min(places)
            spans += [(*p, size) for p in places if p != first]
        found += merged_spans(spans)
    columns = list(zip(*found)) or [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "text_key", "start", "size"])


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte spans ``(doc_id, text_key, start, size)`` whose text also starts earlier in the corpus.

    Together they cover each byte of every ``length``-byte string that occurs
    before: in a smaller ``doc_id``, or earlier in the same document. They may
    overlap. ``text_key`` is the text's ``xxhash64`` and tells rows of one id
    apart; a missing id is ``NO_ID``.
    """
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    long_enough = keyed.where(F.octet_length("text") >= length)

    def anchors(batches):
        for _, every in _stretches(batches, length):
            yield every.anchor_hashes[every.first_of_anchor()]

    regions = _regions(long_enough, length, sketch.recurring(long_enough, anchors), with_content=False)
    same = Window.partitionBy("anchor", "region").orderBy("doc_id", "text_key", "start")
    regions = materialise(regions.withColumn("copy", F.rank().over(same) > 1), "regions")

    def held(batches):
        for batch in batches:
            yield batch.column("anchor").to_numpy().view(np.uint64)

    differing = sketch.recurring(regions.where("NOT copy").select("anchor"), held)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 8
    compared = (_regions(long_enough, length, differing, with_content=True)
                .groupBy(F.pmod("anchor", F.lit(parts))).applyInArrow(lambda table: _scan(table, length), SPANS))
    return regions.where("copy").select("doc_id", "text_key", "start", "size").union(compared)


def without_spans(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The text outside the spans, and the number of separate runs they cover."""
    kept, at, runs = [], 0, 0
    reached = -1
    for span in sorted(spans or (), key=lambda s: s["start"]):
        runs += span["start"] > reached
        if span["start"] > at:
            kept.append(text[at:span["start"]])
        at = max(at, span["start"] + span["size"])
        reached = at
    kept.append(text[at:])
    return b"".join(kept), runs


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the text without its repeats.

    Every byte of a ``length``-byte string that also starts earlier in the corpus
    goes, judged on the input; ``kept`` is binary, since a repeat may begin or end
    inside a character. ``n_spans`` counts maximal removed runs. Null and empty
    texts have no bytes. Rows that repeat an id and text are one document and
    treated alike. Columns of ``docs`` named like the four new ones are replaced.
    """
    new = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*new)
    spans = materialise(repeated_spans(docs, length), "repeats").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "size")).alias("removed_spans")).select(
        F.col("doc_id").alias("span_doc_id"), F.col("text_key").alias("span_text_key"), "removed_spans")
    joined = docs.join(spans, (F.coalesce(docs["doc_id"], F.lit(NO_ID)) == F.col("span_doc_id"))
                       & (F.xxhash64(docs["text"]) == F.col("span_text_key")), "left").drop("span_doc_id", "span_text_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [(t or "").encode("utf-8") for t in part.column("text").to_pylist()]
                kept, runs = zip(*map(without_spans, texts, part.column("removed_spans").to_pylist()))
                sizes = [len(t) for t in texts]
                columns = [c for n, c in zip(part.schema.names, part.columns) if n != "removed_spans"]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(sizes, pa.int64()), pa.array([s - len(k) for s, k in zip(sizes, kept)], pa.int64()),
                     pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                    [*(n for n in part.schema.names if n != "removed_spans"), *new])

    schema = StructType([*docs.schema.fields]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return joined.mapInArrow(cut, schema)
