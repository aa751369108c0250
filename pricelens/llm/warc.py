"""Web archives (WARC 1.1): a writer with revisit records and a reader that salvages damaged files."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from .storage import materialise, shared_folder
from .word_encoding import batch_rows

#: Compressed bytes after which a task begins another archive, so a reader holds one bounded file.
ARCHIVE_BYTES = 64_000_000

RECORDS = ("path string, offset long, length long, record_type string, page_id long, refers_to long, url string, "
           "payload_bytes long, payload_digest string, payload binary, problem string")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Where another record can begin: a gzip member or a version line.
RECORD_START = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]|WARC/1\.[01]\r\n")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, the usual form of WARC digests."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the page's response, or a revisit that names an earlier record with the same payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    fields = [("WARC-Type", kind),
              ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:x-page:{page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", re.sub(r"\s", "%20", url or "about:blank")),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Refers-To", f"<urn:x-page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8") + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(value: str | None) -> int | None:
    found = re.fullmatch(r"<urn:x-page:(-?\d+)>", value or "")
    return int(found[1]) if found else None


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at ``at`` and the position after it; ValueError if any check fails."""
    if not re.compile(rb"WARC/1\.[01]\r\n").match(data, at):
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        raise ValueError("header without end")
    fields = _fields(data[at:end])
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    begin, stop = end + 4, end + 4 + int(fields["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("block of another length")
    head, _, payload = data[begin:stop].partition(b"\r\n\r\n")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and digest and digest != payload_digest(payload):
        raise ValueError("payload with another digest")
    size = _fields(head).get("content-length", "") if kind == "revisit" else str(len(payload))
    return {"record_type": kind, "page_id": _page(fields.get("warc-record-id")),
            "refers_to": _page(fields.get("warc-refers-to")), "url": fields.get("warc-target-uri"),
            "payload_bytes": int(size) if size.isdigit() else None,
            "payload_digest": digest or (payload_digest(payload) if kind == "response" else None),
            "payload": payload if kind == "response" else None}, stop + 4


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The gzip member at ``at`` and the position after it."""
    reader, parts = zlib.decompressobj(31), []
    while not reader.eof:
        chunk = data[at:at + 65_536]
        if not chunk:
            raise ValueError("cut off")
        parts.append(reader.decompress(chunk))
        at += len(chunk) - len(reader.unused_data)
    return b"".join(parts), at


def salvage(data: bytes) -> Iterator[dict]:
    """Every sound record of an archive, and a ``gap`` row for each damaged stretch between them.

    After a failed check the search goes on at the next place where a gzip
    member or a version line begins, and the gap lasts until a record passes.
    """
    at, bad, problem = 0, None, ""
    while at < len(data):
        try:
            if data[at:at + 2] == b"\x1f\x8b":
                text, after = _member(data, at)
                record, used = parse_record(text)
                if used != len(text):
                    raise ValueError("more than one record in a member")
            else:
                record, after = parse_record(data, at)
        except (ValueError, zlib.error) as error:
            if bad is None:
                bad, problem = at, str(error)
            found = RECORD_START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if bad is not None:
            yield {"record_type": "gap", "offset": bad, "length": at - bad, "problem": problem}
            bad = None
        yield record | {"offset": at, "length": after - at}
        at = after
    if bad is not None:
        yield {"record_type": "gap", "offset": bad, "length": len(data) - bad, "problem": problem}


def write_archives(pages: DataFrame, folder: str | None = None, revisit_from_bytes: int = 0) -> DataFrame:
    """Write a record per page and return one row per archive with its path and number of records.

    Of pages with the same payload of at least ``revisit_from_bytes`` bytes, the
    one with the smallest ``page_id`` is stored as a response and the others as
    revisits to it. Null html is an empty payload; a page without an id is always
    a response; rows repeated with the same id are stored alike. Files of tasks
    that were run again are not listed.
    """
    folder = folder or shared_folder(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    shared = (pages.where(F.octet_length("html") >= revisit_from_bytes).groupBy(digest.alias("digest"))
              .agg(F.min("page_id").alias("first_id"), F.count("page_id").alias("n")).where("n > 1").drop("n"))
    planned = pages.withColumn("digest", digest).join(shared, "digest", "left").select(
        "page_id", "url", F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")).alias("refers_to"), "html")

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, n = None, "", 0
        for page_id, url, refers_to, html in batch_rows(batches, "page_id", "url", "refers_to", "html"):
            if out is None:
                path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(path, compression=None)
            packer = zlib.compressobj(3, wbits=31)
            record = format_record(page_id, url, html.encode("utf-8"), refers_to, date)
            out.write(packer.compress(record) + packer.flush())
            n += 1
            if out.tell() >= ARCHIVE_BYTES:
                out.close()
                out = None
                yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return materialise(planned.mapInArrow(write, "path string, n_records long"), "archive-list")


def read_archives(archives: DataFrame, folder: str | None = None, payloads: bool = True) -> DataFrame:
    """Records and gaps of the archives named in ``path``, damaged ones included.

    ``payload_bytes`` and ``payload_digest`` describe the full payload for
    revisits too. ``payloads=False`` leaves the payload column null. ``folder``
    is needed only if the archives lie in a store other than the shared location's.
    """
    spark = archives.sparkSession
    folder = folder or shared_folder(spark, "archives")
    schema = spark.createDataFrame([], RECORDS).schema
    names = schema.names

    def read(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(schema)
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with store.open_input_file(path) as source:
                data = source.read()
            rows, held = [], 0
            for record in salvage(data):
                if not payloads:
                    record["payload"] = None
                rows.append({n: record.get(n) for n in names} | {"path": path})
                held += 200 + len(record.get("payload") or b"")
                if held > 8_000_000:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)

    parallel = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return archives.select("path").repartition(parallel).mapInArrow(read, schema)
