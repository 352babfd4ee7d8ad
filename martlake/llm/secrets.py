"""Secrets in texts: credential patterns, and random strings exposed by a tokenizer.

A byte-pair vocabulary covers language, names and code with few tokens.  A
random string falls apart into many, so a long unbroken string with few
characters per token is likely a key or password.  Digests of known length and
identifiers are random too but no secrets, and are excluded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.kernels import slices
from martlake.llm.stages import bound_batches, read_documents
from martlake.llm.tokenizers import encoding, read_ranks

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_VALUE_CHARS = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
CHARS_PER_TOKEN = 1.9
# Hexadecimal digests by length (MD5, SHA-1, SHA-2), UUIDs, and numbers.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_=-]+)"
)

# A document without 20 such bytes in a row can only hold an assignment.
RUN_BYTES = 20
IN_RUN = np.zeros(256, bool)
IN_RUN[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True

SPANS = "array<struct<kind: string, start: int, end: int>>"
REDACTED = "[redacted]"


def random_strings(text: str, ranks: bytes) -> Iterator[tuple[int, int]]:
    """Unbroken strings with digits and letters that take many tokens for their length."""
    for found in UNBROKEN.finditer(text):
        s = found.group()
        if KNOWN.fullmatch(s) or not (re.search("[0-9]", s) and re.search("[A-Za-z]", s)):
            continue
        if len(s) < CHARS_PER_TOKEN * len(encoding(ranks).encode_ordinary(s)):
            yield found.span()


def secret_spans(text: str, has_run: bool, ranks: bytes) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, in code points, sorted."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_VALUE_CHARS]
    if has_run:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        spans += [(start, 3, end) for start, end in random_strings(text, ranks)]
    return sorted(spans)


def _scan(ranks: bytes, column: pa.Array) -> Iterator[tuple[int, str | None, list[tuple[int, int, int]]]]:
    """Row number, text and secrets of every document of a batch that may have any."""
    for texts in slices(column):
        breaks = ~IN_RUN[texts.data]
        at = np.unique(np.concatenate([[-1], np.flatnonzero(breaks), texts.offsets - 1, [len(texts.data)]]))
        long = np.flatnonzero(np.diff(at) >= RUN_BYTES)
        runs = set(np.searchsorted(texts.offsets, at[long], side="right").tolist())
        for i in range(len(texts)):
            text = column[texts.first + i].as_py() or ""
            yield texts.first + i, text, secret_spans(text, i in runs or i + 1 in runs, ranks)


def _find(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = [[(KINDS[k], start, end) for start, k, end in found] for _, _, found in _scan(ranks, batch.column("text"))]
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in found] for found in spans]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])


def find_secrets(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The secrets of every document: doc_id and spans (kind, start, end), end exclusive, in code points.

    Kinds are ``assign`` (a credential name, then its value), ``access``
    (cloud access keys), ``hex`` (long hexadecimal strings) and ``random``
    (strings that the tokenizer exposes).  Spans are sorted by start, then in
    that order, and may overlap between kinds.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored.  Null and empty texts have no spans;
    repeated rows come back repeated.
    """
    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_find, read_ranks(ranks_path)), f"doc_id long, spans {SPANS}"
    )


def _redact(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, out = batch.schema.get_field_index("text"), batch.column("text").to_pylist()
        for row, text, spans in _scan(ranks, batch.column("text")):
            parts, done = [], 0
            for start, _, end in spans:
                if start >= done:
                    parts += [text[done:start], REDACTED]
                done = max(done, end)
            if parts:
                out[row] = "".join([*parts, text[done:]])
        yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))


def redact_secrets(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by a mark; null texts stay null."""
    bound_batches(docs.sparkSession)
    return docs.mapInArrow(partial(_redact, read_ranks(ranks_path)), docs.schema)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the pattern matches, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read_documents(spark, root, "doc_id", "text")).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count("random").alias("n_random"),
    )
