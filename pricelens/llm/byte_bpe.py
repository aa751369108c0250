"""Byte-level BPE over a whole corpus, with each distinct word encoded once.

Texts are cut into words together with the white space before them, a place
where no match of the split pattern can reach across. A block of documents is
kept as positions in its own list of distinct words. The lists are shuffled by
word, so that one task sees every copy of a word and encodes it once; the ids
return to their blocks, where the positions put the documents together again.
Positions and lists go through one shuffle, which both steps read, so that the
positions are on disk once.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .word_encoding import batch_rows, text_groups

#: Characters of text in a block. Larger blocks repeat fewer words between them.
BLOCK_CHARS = 8_000_000

WORD = re.compile(r"\s*\S+|\s+")
#: White space to Python's patterns but not to the vocabulary's; such texts stay whole.
UNCLEAR_SPACE = re.compile("[\x1c-\x1f]")

#: ``place`` deals rows out: a part of the words, or a block's documents, whose place is below zero.
BLOCKS = "place long, block long, part int, payload binary"
ENCODED = "doc_id long, n_tokens long, ids binary"


def pack(arrays: list[bytes]) -> bytes:
    """Byte strings as one compressed value."""
    lengths = np.array([len(a) for a in arrays], "<u4")
    return zlib.compress(np.array([len(arrays)], "<u4").tobytes() + lengths.tobytes() + b"".join(arrays), 1)


def unpack(value: bytes) -> list[bytes]:
    data = zlib.decompress(value)
    n = int.from_bytes(data[:4], "little")
    ends = 4 + 4 * n + np.cumsum(np.frombuffer(data, "<u4", n, 4), dtype=np.int64)
    return [data[a:b] for a, b in zip([4 + 4 * n, *ends[:-1].tolist()], ends.tolist())]


def byte_planes(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers as all their lowest bytes, then the next ones, which compresses small values well."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def from_byte_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: a base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str, pattern: str):
    import tiktoken

    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token-byte table: start and length of each id's bytes, and all bytes."""
    table = {rank: token for token, rank in read_ranks(path).items()}
    tokens = [table.get(i, b"") for i in range(max(table) + 1)]
    lengths = np.array([len(t) for t in tokens])
    return np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(tokens), np.uint8)


def _gather(at: np.ndarray, starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that entries ``at`` name, one after another."""
    n = lengths[at]
    ends = np.cumsum(n)
    return values[np.repeat(starts[at] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]


def _word_blocks(parts: int):
    """Rows of blocks: documents as word positions (part -1), and distinct words by part.

    A block's number also depends on its words. Should Spark have to cut an input again
    whose rows then come in another order, positions never meet the words of another cut.
    """

    def cut(batches):
        partition = TaskContext.get().partitionId()
        for number, group in enumerate(text_groups(batch_rows(batches, "doc_id", "text"), BLOCK_CHARS)):
            seen: dict[str, int] = {}
            docs = []
            for _, text in group:
                words = [text] if text and UNCLEAR_SPACE.search(text) else WORD.findall(text or "")
                for word in set(words).difference(seen):
                    seen[word] = len(seen)
                docs.append(np.fromiter(map(seen.__getitem__, words), "<u4", len(words)))
            codes = np.concatenate(docs)
            # Frequent words get small numbers, which compress well.
            frequent = np.argsort(-np.bincount(codes, minlength=len(seen)), kind="stable")
            new_code = np.empty(len(seen), "<u4")
            new_code[frequent] = np.arange(len(seen))
            codes = new_code[codes]
            words = [w.encode("utf-8") for w in seen]
            words = [words[i] for i in frequent.tolist()]
            part = np.array([zlib.crc32(w) % parts for w in words], "<u4")
            order = np.argsort(part, kind="stable")  # the order in which the parts' ids come back
            ids = np.array([i or 0 for i, _ in group], "<i8")
            nulls = np.array([i is None for i, _ in group])
            counts = np.array([len(d) for d in docs], "<u4")
            rows = [(-1, pack([ids.tobytes(), nulls.tobytes(), counts.tobytes(), byte_planes(part), byte_planes(codes)]))]
            bounds = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1, append=-1)) if words else []
            for a, b in zip(bounds[:-1], bounds[1:]):
                rows.append((int(part[order[a]]), pack([words[i] for i in order[a:b]])))
            name = f"{partition} {number} ".encode() + b"".join(payload for _, payload in rows)
            block = int.from_bytes(hashlib.blake2b(name, digest_size=8).digest(), "little") >> 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1 - block if r[0] < 0 else r[0] for r in rows], pa.int64()), pa.array([block] * len(rows), pa.int64()),
                 pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                ["place", "block", "part", "payload"])

    return cut


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str) -> DataFrame:
    """Token ids of every whole text, as the ``tiktoken`` library gives them.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    has none; repeated or null ``doc_id`` values keep all their rows; an empty
    table gives an empty result.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.select("doc_id", "text").mapInArrow(_word_blocks(parts), BLOCKS).groupBy("place")

    def encode_words(table: pa.Table) -> pa.Table:
        encode = _encoding(ranks_path, pattern).encode_ordinary
        known: dict[bytes, bytes] = {}
        payloads = []
        table = table.filter(pc.greater_equal(table["part"], 0))
        for payload in table["payload"]:
            words = unpack(payload.as_py())
            for word in set(words).difference(known):
                known[word] = np.array(encode(word.decode("utf-8")), "<u4").tobytes()
            ids = [known[w] for w in words]
            payloads.append(pack([byte_planes(np.array([len(i) // 4 for i in ids], "<u4")),
                                  byte_planes(np.frombuffer(b"".join(ids), "<u4"))]))
        return pa.table({"place": pc.subtract(-1, table["block"]), "block": table["block"], "part": table["part"],
                         "payload": pa.array(payloads, pa.binary())})

    def reassemble(documents: pa.Table, encoded: pa.Table) -> pa.Table:
        if not documents.num_rows or documents["part"][0].as_py() >= 0:  # words, which are encoded already
            return empty
        ids, nulls, counts, part, codes = unpack(documents["payload"][0].as_py())
        words = [unpack(payload) for _, payload in sorted(zip(encoded["part"].to_pylist(), encoded["payload"].to_pylist()))]
        lengths, flat = (np.concatenate([np.empty(0, "<u4"), *(from_byte_planes(w[i]) for w in words)]) for i in (0, 1))
        lengths = lengths.astype(np.int64)
        part = from_byte_planes(part)
        place = np.empty(len(part), np.int64)
        place[np.argsort(part, kind="stable")] = np.arange(len(part))
        codes = place[from_byte_planes(codes)]
        tokens = _gather(codes, np.cumsum(lengths) - lengths, lengths, flat).astype("<u4").tobytes()
        ends = np.cumsum(np.frombuffer(counts, "<u4"), dtype=np.int64)
        upto = np.concatenate([[0], np.cumsum(lengths[codes])])[ends]
        begin = np.concatenate([[0], upto[:-1]])
        return pa.table({"doc_id": pa.array(np.frombuffer(ids, "<i8"), pa.int64(), mask=np.frombuffer(nulls, bool)),
                         "n_tokens": pa.array(upto - begin, pa.int64()),
                         "ids": pa.array([tokens[4 * a:4 * b] for a, b in zip(begin, upto)], pa.binary())})

    empty = pa.table({"doc_id": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())})
    return placed.cogroup(placed.applyInArrow(encode_words, BLOCKS).groupBy("place")).applyInArrow(reassemble, ENCODED)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes behind each row's ``ids``, from the token-byte table."""

    def decode(batches):
        starts, lengths, values = _token_bytes(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                decoded = [_gather(np.frombuffer(ids, "<u4"), starts, lengths, values).tobytes()
                           for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    columns = encoded.select("doc_id", "n_tokens", "ids")
    return columns.mapInArrow(decode, ENCODED + ", decoded binary")
