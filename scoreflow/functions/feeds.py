"""Unpacking landed feed objects into classified lines.

A feed file is gzipped UTF-8 text: line 1 is the business date, line 2 the column names, then data
rows up to the first empty line or the end, the last of which is a row-count trailer when it is an
integer. Lines are split at LF and stripped of white space (a CR goes, a BOM stays).

Spark SQL has no gunzip, so this is the one step that runs in Python. It streams each object through
``zlib`` in fixed-size chunks: a first pass checks that the content is exactly one complete gzip stream
(nothing is emitted otherwise), a second pass yields lines with one line of look-ahead to recognise the
trailer. Memory per task is one chunk plus one output buffer, whatever the file size.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle


GZIP_MAGIC = b"\x1f\x8b"
_CHUNK = 1 << 20
_FLUSH_ROWS = 8192
_INTEGER = re.compile(r"[+-]?[0-9]+")

UNPACKED_SCHEMA = (
    "path string, kind string, status string, text_bytes bigint, date_line string, header_line string, "
    "rows bigint, trailer string, row_number bigint, line string"
)
_FIELDS = [f.split(" ")[0] for f in UNPACKED_SCHEMA.split(", ")]
_TYPES = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(),
          pa.int64(), pa.string()]


class NotOneGzipStream(ValueError):
    """The content ends before its gzip stream does, or carries bytes after it."""


def _inflate(content: bytes) -> Iterator[bytes]:
    """Uncompressed chunks of exactly one complete gzip stream; raises at the end otherwise."""
    d = zlib.decompressobj(16 + zlib.MAX_WBITS)
    view = memoryview(content)
    pos = 0
    while pos < len(content) and not d.eof:
        data = view[pos:pos + _CHUNK]
        pos += len(data)
        while data and not d.eof:
            out = d.decompress(data, _CHUNK)
            if out:
                yield out
            data = d.unconsumed_tail
    if not d.eof:
        raise NotOneGzipStream("truncated gzip stream")
    tail = d.flush()
    if tail:
        yield tail
    if d.unused_data or pos < len(content):
        raise NotOneGzipStream("data after the gzip stream")


def gzip_status(content: bytes) -> tuple[str, int | None]:
    """('ok', uncompressed bytes), ('not_gzip', None) or ('corrupt', None)."""
    if not content.startswith(GZIP_MAGIC):
        return "not_gzip", None
    try:
        return "ok", sum(len(chunk) for chunk in _inflate(content))
    except (zlib.error, NotOneGzipStream):
        return "corrupt", None


def _lines(content: bytes) -> Iterator[str]:
    """Decoded lines split at LF exactly (a trailing LF yields a final empty line)."""
    pending = b""
    for chunk in _inflate(content):
        parts = (pending + chunk).split(b"\n")
        pending = parts.pop()
        for p in parts:
            yield p.decode("utf-8", errors="replace")
    yield pending.decode("utf-8", errors="replace")


def classify_file(path: str, content: bytes) -> Iterator[tuple]:
    """Rows of UNPACKED_SCHEMA for one object: one 'row' per data row, then one 'file' summary."""
    status, size = gzip_status(content)
    date_line = header_line = trailer = None
    rows = 0
    if status == "ok":
        lines = _lines(content)
        date_line = next(lines, None)
        date_line = date_line.strip() if date_line is not None else None
        header_line = next(lines, None)
        header_line = header_line.strip() if header_line is not None else None
        held = None
        for raw in lines:
            line = raw.strip()
            if line == "":
                break
            if held is not None:
                rows += 1
                yield (path, "row", None, None, None, None, None, None, rows, held)
            held = line
        if held is not None:
            if _INTEGER.fullmatch(held):
                trailer = held
            else:
                rows += 1
                yield (path, "row", None, None, None, None, None, None, rows, held)
    yield (path, "file", status, size, date_line, header_line, rows, trailer, None, None)


def summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As ``unpack_batches``, but only the summary of each file leaves the task."""
    return unpack_batches(batches, rows=False)


def unpack_batches(batches: Iterator[pa.RecordBatch], rows: bool = True) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: (path, content) batches in, UNPACKED_SCHEMA batches out."""
    buf: list[tuple] = []

    def flush():
        cols = list(zip(*buf)) if buf else [[] for _ in _FIELDS]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(cols, _TYPES)], names=_FIELDS)

    for batch in batches:
        paths = batch.column(0).to_pylist()
        contents = batch.column(1)
        for i, path in enumerate(paths):
            content = contents[i].as_py() or b""
            for rec in classify_file(path, content):
                if rows or rec[1] == "file":
                    buf.append(rec)
                if len(buf) >= _FLUSH_ROWS:
                    yield flush()
                    buf = []
    if buf:
        yield flush()


# Ship this module's code with each task, so executors need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
