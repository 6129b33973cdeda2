"""WARC archives of web pages, and a two-level index to find captures in them.

Archives are gzip files with one member per record, so a record can be read by its offset and length alone. Of pages
with the same content, one is stored in full and the others point to it. The index sorts all captures by a key with
the host reversed, packs them into compressed blocks, and keeps the first key and the place of each block in a
sparse directory. A look-up finds the block by binary search in the directory, reads it, finds the capture by binary
search in the block, and reads the record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.rows import broadcast_if_small
from scoreflow.session import stage

#: Bytes of a file, about, so that one task can hold it; a larger record has a file of its own.
FILE_BYTES = 128 << 20
#: Captures in a compressed block of the index.
BLOCK_CAPTURES = 1000

CAPTURE = ("key string, id string, url string, type string, refers_to string, digest string, payload_bytes long, "
           "date string, file string, offset long, length long")
CAPTURE_FIELDS = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in CAPTURE.split(", ")])


def one_line(url: str | None) -> str:
    """The URL as it is written in a header: line breaks are escaped."""
    return (url or "").replace("\r", "%0D").replace("\n", "%0A")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then port and path, so that captures of a site lie together."""
    url = one_line(url)
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    if not host:
        return url
    place = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "") + ")" + place


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(id_: str | None, url: str | None, html: str | None, refers_to: str | None, date: str) -> bytes:
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if id_ is None else id_}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else one_line(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _write_members(members: DataFrame, path: str, file_bytes: int) -> None:
    """Writes gzip members, one per row of the binary column ``member``, back to back into files of at most ``file_bytes``
    bytes (or one member) in a new folder. Every task numbers its files, and each number has a folder.

    Spark's text writer ends every row with a separator. A member ends with the size of its content, whose last
    byte is 0 below 16 MB; that byte is the separator here. Larger members are followed by an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty, volume, size = gzip.compress(b"", mtime=0), 0, 0
        for batch in batches:
            values, volumes = [], []
            for member in batch["member"]:
                member = member.as_py()
                values.append((member if member[-1] == 0 else member + empty)[:-1])
                if size and size + len(values[-1]) >= file_bytes:
                    volume, size = volume + 1, 0
                size += len(values[-1]) + 1
                volumes.append(volume)
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary()), pa.array(volumes, pa.int32())], ["value", "volume"])

    rows = members.mapInArrow(run, "value binary, volume int").select(F.col("value").cast("string"), "volume")
    rows.write.option("lineSep", "\0").partitionBy("volume").text(path)


def _members(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of every gzip member of a file; empty ones belong to the member before."""
    at = 0
    while at < len(data):
        reader, begin, parts = zlib.decompressobj(31), at, []
        while not reader.eof:
            if at >= len(data):
                raise ValueError("the last record of the file is cut off")
            chunk = data[at : at + (1 << 16)]
            parts.append(reader.decompress(chunk))
            at += len(chunk) - len(reader.unused_data)
        if content := b"".join(parts):
            yield begin, at - begin, content


def write_archives(pages: DataFrame, path: str, least: int = 0, date: datetime | None = None, file_bytes: int = FILE_BYTES) -> None:
    """Writes a record for every row of ``pages`` (``id``, ``url``, ``html``) into WARC files in the new folder ``path``.

    Of pages with equal content of at least ``least`` bytes, the one with the largest id is a response and the others
    are revisits of it; all others are responses. The payload is the HTML in UTF-8, null being empty. Rows without an
    id are responses, and so are rows that repeat the largest id. ``date`` is the time of capture, by default now.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    repeated = (
        rows.where((F.octet_length(F.coalesce("html", F.lit(""))) >= least) & F.col("id").isNotNull())
        .groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    linked = rows.join(broadcast_if_small(repeated), "digest", "left").select(
        F.col("id").cast("string"), "url", "html", F.when(F.col("id") != F.col("original"), F.col("original").cast("string")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = zip(*(batch[c].slice(k, 500).to_pylist() for c in ("id", "url", "html", "refers_to")))
                yield pa.RecordBatch.from_arrays([pa.array([gzip.compress(_record(*r, stamp), 5, mtime=0) for r in rows], pa.binary())], ["member"])

    _write_members(linked.mapInArrow(run, "member binary"), path, file_bytes)


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)


def _capture(content: bytes) -> dict:
    """What the index keeps of a record; the digest of a stored payload is worked out anew and must agree."""
    head, _, rest = content.partition(b"\r\n\r\n")
    known = _headers(head)
    http, _, payload = rest[: int(known["Content-Length"])].partition(b"\r\n\r\n")
    digest = known["WARC-Payload-Digest"].removeprefix("sha1:")
    if known["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {known['WARC-Record-ID']} is damaged")
    name = {k: v.removeprefix("<urn:page:").removesuffix(">") for k, v in known.items() if k in ("WARC-Record-ID", "WARC-Refers-To")}
    url = known.get("WARC-Target-URI")
    return {"key": url_key(url), "id": name["WARC-Record-ID"] or None, "url": url, "type": known["WARC-Type"], "refers_to": name.get("WARC-Refers-To"),
            "digest": digest, "payload_bytes": int(_headers(http)["Content-Length"]), "date": known["WARC-Date"]}


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, with its place: columns as in ``CAPTURE``, without the payload."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                rows = []
                for offset, length, content in _members(memoryview(data.as_buffer())):
                    rows.append(_capture(content) | {"file": file.as_py(), "offset": offset, "length": length})
                yield pa.RecordBatch.from_pylist(rows, CAPTURE_FIELDS)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, CAPTURE)


def write_index(captures: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Writes the sorted blocks of ``captures`` to ``path``/blocks and their sparse directory to ``path``/directory."""
    spark = captures.sparkSession
    columns = captures.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK_CAPTURES):
                lines = "".join(json.dumps(list(row.values()), ensure_ascii=False) + "\n" for row in batch.slice(k, BLOCK_CAPTURES).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([gzip.compress(lines.encode(), 6, mtime=0)], pa.binary())], ["member"])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                found = [(json.loads(c[: c.index(b"\n")])[0], file.as_py(), at, n) for at, n, c in _members(memoryview(data.as_buffer()))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))] if found else [pa.array([], t) for t in (pa.string(), pa.string(), pa.int64(), pa.int64())], ["first_key", "file", "offset", "length"])

    # Captures of one much repeated URL are spread by their other columns.
    order = ["key", "date", "id", "file", "offset"]
    ordered = stage(captures, "captures").repartitionByRange(*order).sortWithinPartitions(*order).select("key", *(c for c in columns if c != "key"))
    _write_members(ordered.mapInArrow(pack, "member binary"), f"{path}/blocks", file_bytes)
    files = spark.read.format("binaryFile").load(f"{path}/blocks").select("path", "content")
    files.mapInArrow(locate, "first_key string, file string, offset long, length long").write.parquet(f"{path}/directory")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an index, from its blocks: columns as in ``CAPTURE``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                for _, _, content in _members(memoryview(data.as_buffer())):
                    rows = map(json.loads, content.decode().split("\n")[:-1])
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CAPTURE_FIELDS)], CAPTURE_FIELDS.names)

    return spark.read.format("binaryFile").load(f"{path}/blocks").select("content").mapInArrow(run, CAPTURE)


class CaptureIndex:
    """Look-ups by URL. Holds the sparse directory, one entry for ``BLOCK_CAPTURES`` captures; all else is read in ranges."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.directory = sorted(map(tuple, spark.read.parquet(f"{path}/directory").collect()))
        self.keys = [entry[0] for entry in self.directory]

    def _range(self, file: str, offset: int, length: int) -> bytes:
        """Content of the member at this place, by a range read through the file system that Spark uses."""
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(file)
        stream = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(place)
        try:
            stream.seek(offset)
            return gzip.decompress(bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length)))
        finally:
            stream.close()

    def captures(self, url: str) -> list[dict]:
        """All captures with the key of ``url``, in order of time."""
        key, found = url_key(url), []
        # The key may begin within the block before the first one that starts with it.
        for _, *place in self.directory[max(0, bisect_left(self.keys, key) - 1) :]:
            lines = [json.loads(line) for line in self._range(*place).decode().split("\n")[:-1]]
            keys = [line[0] for line in lines]
            if keys[0] > key:
                break
            found += [dict(zip(CAPTURE_FIELDS.names, line)) for line in lines[bisect_left(keys, key) :] if line[0] == key]
        return found

    def payload(self, capture: dict) -> bytes:
        """The stored page of a capture that is a response."""
        content = self._range(capture["file"], capture["offset"], capture["length"])
        head, _, rest = content.partition(b"\r\n\r\n")
        return rest[: int(_headers(head)["Content-Length"])].partition(b"\r\n\r\n")[2]
