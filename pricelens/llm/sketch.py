"""A bitmap of the hashes that occur in two or more places of a corpus.

It may hold hashes that occur once, but never misses one that recurs. Hashes are
compared at far more places than the bitmap has, so that only those that recur
fill it, and its size follows their number. Operators use it to leave out what
cannot have a partner; their results do not depend on how well it filters.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from .storage import materialise, shared_folder

#: Hashes are compared by their first PLACE_BITS bits, in 2 ** PART_BITS parts.
PLACE_BITS, PART_BITS = 35, 10
#: The bitmap has 2 ** 16 to 2 ** 31 bits (256 MB), and up to there at least four for each hash that recurs.
LEAST_BITS, MOST_BITS = 16, 31
#: Hashes gathered before a task sends what it has seen.
GATHERED = 3_000_000

SEEN = "part int, once binary, twice binary"
RECURRING = "part int, n long, places binary"


def packed(places: np.ndarray) -> bytes:
    """Ascending places as gaps, byte by byte: most gaps are small, so that only their lowest bytes take space."""
    gaps = np.diff(places, prepend=places.dtype.type(0)).astype("<u4")
    return zlib.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(value: bytes) -> np.ndarray:
    gaps = np.frombuffer(zlib.decompress(value), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(gaps).view("<u4").ravel(), dtype=np.int64)


def _seen(places: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    places = np.concatenate(places)
    places.sort()
    new = np.concatenate([[True], places[1:] != places[:-1]])
    again = np.unique(places[~new])
    once = places[new]
    cuts = np.arange((1 << PART_BITS) + 1, dtype=np.uint64) << np.uint64(PLACE_BITS - PART_BITS)
    low = np.uint64((1 << (PLACE_BITS - PART_BITS)) - 1)
    rows = [(part, packed(once[a:b] & low), packed(again[c:d] & low)) for part, (a, b), (c, d) in zip(
        range(len(cuts)), pairwise(np.searchsorted(once, cuts)), pairwise(np.searchsorted(again, cuts))) if b > a]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                     ["part", "once", "twice"])


def _merged(table: pa.Table) -> pa.Table:
    """The places of one part that hold two hashes or more."""
    places = np.concatenate([unpacked(value.as_py()).astype("<u4") for column in ("once", "twice") for value in table[column]])
    places.sort()
    again = np.unique(places[1:][places[1:] == places[:-1]])
    return pa.table({"part": pa.array([table["part"][0].as_py()], pa.int32()), "n": pa.array([len(again)], pa.int64()),
                     "places": pa.array([packed(again)], pa.binary())})


def recurring(frame: DataFrame, hashes: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]) -> str:
    """Write the bitmap of hashes that recur and return its path.

    ``hashes`` turns a partition's batches into arrays of 64-bit hashes, each
    occurrence that counts once.
    """

    def gather(batches):
        held, n = [], 0
        for array in hashes(batches):
            held.append(array >> np.uint64(64 - PLACE_BITS))
            n += len(array)
            if n >= GATHERED:
                yield from _seen(held)
                held, n = [], 0
        if n:
            yield from _seen(held)

    found = materialise(frame.mapInArrow(gather, SEEN).groupBy("part").applyInArrow(_merged, RECURRING), "recurring-places")
    n = found.agg(F.sum("n")).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, (4 * n).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                marks = np.zeros(1 << (bits - PART_BITS), bool)
                marks[unpacked(row["places"]) >> (PLACE_BITS - bits)] = True
                yield pa.RecordBatch.from_pydict({"part": pa.array([row["part"]], pa.int32()),
                                                  "bits": [np.packbits(marks, bitorder="little").tobytes()]})

    path = shared_folder(frame.sparkSession, "recurring")
    found.mapInArrow(mark, "part int, bits binary").write.parquet(path)
    return path


_loaded: dict[str, np.ndarray] = {}


def load(*paths: str) -> list[np.ndarray]:
    """The bytes of each bitmap, read once per worker. Bitmaps of earlier calls are let go."""
    for path in set(_loaded).difference(paths):
        del _loaded[path]
    for path in set(paths).difference(_loaded):
        _loaded[path] = _read(path)
    return [_loaded[path] for path in paths]


def _read(path: str) -> np.ndarray:
    bits = np.zeros(1 << (LEAST_BITS - 3), np.uint8)
    store, root = fs.FileSystem.from_uri(path)
    for info in store.get_file_info(fs.FileSelector(root)):
        if info.path.endswith(".parquet"):
            with store.open_input_file(info.path) as source:
                for batch in pq.ParquetFile(source).iter_batches(batch_size=8):
                    for row in batch.to_pylist():
                        size = len(row["bits"])
                        if len(bits) != size << PART_BITS:
                            bits = np.zeros(size << PART_BITS, np.uint8)
                        bits[row["part"] * size:(row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return bits


def recurs(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may recur; False only for hashes that do not."""
    places = (hashes >> np.uint64(62 - len(bits).bit_length())).astype(np.int64)
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
