"""Token ids as flat binary files that training jobs map into memory.

Each file holds the ids of consecutive documents as unsigned 16- or 32-bit
integers, followed by nothing else; beside it lie the documents' ids and their
64-bit offsets. Files are written independently, then prefix sums over their
token counts give every file its place in the whole corpus.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from .storage import materialise, shared_folder
from .word_encoding import batch_rows, text_encoder, text_groups

FILES = "part int, tokens_path string, index_path string, width int, n_docs long, n_null_ids long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every document and write token files in ascending ``doc_id`` order.

    Returns one row per file with its paths, counts and ``base``, the number of
    tokens in the files before it. A null or empty text gives the end id alone;
    rows without a ``doc_id`` come first; repeated ids keep all their rows. An
    empty table gives no files. A task that is run again writes files under new
    names, and only those of the successful attempt are listed.
    """
    folder = folder or shared_folder(docs.sparkSession, "tokens")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        encoder = text_encoder(tokenizer_path)
        kind = np.dtype("<u2" if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4")
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/{uuid.uuid4().hex}"
        ids, lengths = [], []
        with store.open_output_stream(f"{name}.tokens") as out:
            for group in text_groups(batch_rows(batches, "doc_id", "text")):
                for (doc_id, _), packed in zip(group, encoder.encode([t for _, t in group]), strict=True):
                    tokens = np.frombuffer(packed + end, "<u4").astype(kind)
                    out.write(tokens.tobytes())
                    ids.append(doc_id)
                    lengths.append(len(tokens))
        if not ids:
            store.delete_file(f"{name}.tokens")
            return
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        with store.open_output_stream(f"{name}.index") as out:
            out.write(np.array([i or 0 for i in ids], "<i8").tobytes())
            out.write(offsets.tobytes())
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "tokens_path": [f"{name}.tokens"], "index_path": [f"{name}.index"],
            "width": pa.array([kind.itemsize], pa.int32()), "n_docs": [len(ids)],
            "n_null_ids": [ids.count(None)], "n_tokens": [int(offsets[-1])]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = materialise(ordered.mapInArrow(write, FILES), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's integers, mapped into memory where the store is a local or mounted disk."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), kind)


def read_token_files(files: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per document, read back from the token files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers. ``folder`` is
    needed only if the files lie in a store other than the shared location's.
    """
    spark = files.sparkSession
    folder = folder or shared_folder(spark, "tokens")
    parallel = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            n = file["n_docs"]
            tokens = _mapped(store, file["tokens_path"], f"<u{file['width']}")
            index = _mapped(store, file["index_path"], "<i8")
            ids, offsets = index[:n], index[n:]
            for at in range(0, n, 10_000):
                upto = min(n, at + 10_000)
                sums = [zlib.crc32(tokens[offsets[i]:offsets[i + 1]].astype("<u4").tobytes()) for i in range(at, upto)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[at:upto], pa.int64(), mask=np.arange(at, upto) < file["n_null_ids"]),
                    "start": pa.array(offsets[at:upto] + file["base"], pa.int64()),
                    "n_tokens": pa.array(np.diff(offsets[at:upto + 1]), pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64())})

    return files.repartition(parallel).mapInArrow(read, DOCUMENTS)
