"""Web archives (WARC) with an index: written once, then read by byte range.

Each record is a gzip member of its own, so that it can be read without the
records before it.  Writing returns an index of where each record lies.
Reading starts from the index: whatever rows are selected there are sorted by
file and offset, and neighbouring byte ranges are fetched together.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.stages import bound_batches, materialise
from martlake.session import local_path, new_work_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "2025-01-01T00:00:00Z"
COMPRESSION_LEVEL = 4
# Ranges closer than this are read as one; a read is cut at the other size.
GAP_BYTES = 64 << 10
READ_BYTES = 4 << 20
# Compressed bytes that one task reads.
TASK_BYTES = 16 << 20

INDEX = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all tasks share."""
    path = local_path(folder)
    return (fs.LocalFileSystem(), path) if path else fs.FileSystem.from_uri(folder)


def record_id(page_id: int | None) -> str:
    """A URN that holds the page's id; a page without one gets a random URN."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.UUID(int=page_id & 0xFFFFFFFFFFFFFFFF)}>"


def page_id(urn: str) -> int | None:
    number = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    return None if number >> 64 else number - (number >> 63 << 64)


def build_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record: an HTTP response with its payload, or only its headers for a revisit."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page),
        "WARC-Date": CAPTURED,
        # Control characters and spaces would break the header.
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": record_id(refers_to) if revisit and refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Headers, payload length as captured, and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    captured = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return headers, captured, payload


def _write(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write one archive per task.  A task that is run again writes a new file, and only that one is in the index."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                payload = (row["html"] or "").encode()
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                revisit = row["response_id"] is not None and row["response_id"] != row["page_id"]
                record = build_record(row["page_id"], row["url"], payload, digest, row["response_id"], revisit)
                packer = zlib.compressobj(COMPRESSION_LEVEL, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                rows.append((row["page_id"], row["url"], digest, "revisit" if revisit else "response", name, offset, len(member)))
                offset += len(member)
            kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in INDEX.split(", ")])


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every page into archives below ``folder`` and return their index.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored and a null html is empty.  Of pages with equal payloads of at
    least ``min_revisit_bytes`` bytes, the one with the largest page_id keeps
    the payload; the others become revisits that refer to it.  Rows that
    repeat a page_id with the same payload are alike.
    """
    bound_batches(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"), F.sha1(payload).alias("sha1"))
    responses = (
        pages.filter(F.octet_length("html") >= min_revisit_bytes).groupBy(F.col("sha1").alias("same")).agg(F.max("page_id").alias("response_id"))
    )
    records = pages.join(responses, F.col("sha1") == F.col("same"), "left").drop("same")
    return materialise(records.mapInArrow(partial(_write, folder), INDEX), "warc-index")


def ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Index rows, sorted by file and offset, in groups worth one read each."""
    group: list[dict] = []
    for row in rows:
        if group:
            last = group[-1]
            near = row["file"] == last["file"] and row["offset"] - last["offset"] - last["length"] <= GAP_BYTES
            if not near or row["offset"] + row["length"] - group[0]["offset"] > READ_BYTES:
                yield group
                group = []
        group.append(row)
    if group:
        yield group


def _read(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    system, path = open_folder(folder)
    for batch in batches:
        for group in ranges(batch.to_pylist()):
            start = group[0]["offset"]
            with system.open_input_file(f"{path}/{group[0]['file']}") as archive:
                data = archive.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
            rows = []
            for row in group:
                at = row["offset"] - start
                headers, captured, payload = parse_record(zlib.decompress(data[at : at + row["length"]], 31))
                kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record in {row['file']} at {row['offset']}")
                refers_to = page_id(headers["WARC-Refers-To"]) if "WARC-Refers-To" in headers else None
                rows.append((page_id(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), captured, digest, kind, refers_to, payload if kind == "response" else None))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=[*(x.split()[0] for x in RECORDS.split(", ")), "payload"])


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, with their payloads (null for revisits).

    Filter the index first to read part of an archive.  Each payload is
    checked against its digest; a damaged record ends the job.
    """
    # The index is tiny beside what it points to, so the number of tasks goes by the bytes to be read.
    tasks = max(1, math.ceil((index.agg(F.sum("length")).first()[0] or 0) / TASK_BYTES))
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(partial(_read, folder), f"{RECORDS}, payload binary")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then read every record back from the archives."""
    folder = new_work_dir(spark, "warc")
    index = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    records = read_archives(index, folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
