"""Training sequences of power-of-two lengths, each from a single document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .word_encoding import batch_rows, text_encoder, text_groups

PIECES = "doc_id long, start long, length long, doc_tokens long, tokens binary"


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two up to ``longest``, largest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, longest: int = 4096) -> DataFrame:
    """Cut every document's ids into pieces whose lengths are powers of two.

    Each piece is a sequence of its own, so no sequence crosses documents and
    none needs padding; sequences of one ``length`` form a bucket from which a
    trainer draws its batches (write with ``partitionBy("length")`` to store the
    buckets apart). ``longest`` must be a power of two. ``tokens`` holds the ids
    as little-endian unsigned 32-bit integers. A null or empty text is the end
    id alone; repeated ids keep all their rows; an empty table gives no pieces.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches):
        encoder = text_encoder(tokenizer_path)
        for group in text_groups(batch_rows(batches, "doc_id", "text")):
            rows = []
            for (doc_id, _), ids in zip(group, encoder.encode([t for _, t in group]), strict=True):
                ids += end
                total, start = len(ids) // 4, 0
                for length in binary_lengths(total, longest):
                    rows.append((doc_id, start, length, total, ids[4 * start:4 * (start + length)]))
                    start += length
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "start", "length", "doc_tokens", "tokens"])

    return (docs.select("doc_id", "text").mapInArrow(pieces, PIECES)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
