"""Write web pages as WARC archives and read any WARC archive in parallel.

Each record is a gzip member of its own, so a reader can start anywhere. Reading tasks
take byte ranges of the files: a task looks for the gzip magic number from its range's
start, accepts a candidate only if the member decodes to a WARC header, and owns the
records that start inside its range, reading past the end for the last one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import slices_by_bytes

MAGIC = b"\x1f\x8b\x08"
#: Bytes of archive that one task scans.
RANGE_BYTES = 16 << 20
#: Payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT = 1000
RECORD = (
    "path string, offset long, record_type string, record_id string, refers_to string, target_uri string,"
    " payload_digest string, payload_length long, payload binary"
)


def _member(kind: str, headers: dict[str, str | None], body: bytes) -> bytes:
    """One gzip member holding a WARC record. Line breaks in a value are percent-encoded."""
    lines = [b"WARC/1.1", f"WARC-Type: {kind}".encode()]
    for name, value in headers.items():
        if value is not None:
            lines.append(f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A").encode())
    lines.append(b"Content-Length: %d" % len(body))
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"\r\n".join(lines) + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices_by_bytes(batches, "payload", 8 << 20):
        out = []
        for r in batch.to_pylist():
            headers = {
                "WARC-Record-ID": f"<{r['record_id']}>",
                "WARC-Date": "1970-01-01T00:00:00Z",
                "WARC-Target-URI": r["target_uri"],
                "WARC-Payload-Digest": f"sha1:{r['payload_digest']}",
            }
            if r["refers_to"] is None:
                http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(r["payload"])
                data = _member("response", headers | {"Content-Type": "application/http; msgtype=response"}, http + r["payload"])
            else:
                headers |= {
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": f"<{r['refers_to']}>",
                    "X-Payload-Length": str(r["payload_length"]),
                }
                data = _member("revisit", headers, b"")
            # A member ends with its length's highest byte. The text writer ends each row
            # with a zero byte, which stands for it; members of 16 MB and more have
            # another one there, and a small record after them ends in zero again.
            if data[-1]:
                data += _member("metadata", {"WARC-Record-ID": f"<{r['record_id']}:end>"}, b"")
            out.append(data[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])


def write_archive(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    least_revisit: int = LEAST_REVISIT,
) -> None:
    """Write one WARC record per row of ``pages`` into files below ``path``.

    Of the rows with equal payloads of at least ``least_revisit`` bytes, the one with the
    largest id is a response and the others are revisit records that refer to it. Shorter
    payloads are always responses. Record ids are ``urn:page:<id>``.

    A NULL payload is written as an empty one, a NULL url without a target, a NULL id as
    ``urn:page:null``. Rows that share the largest id are all responses, and so are
    copies none of which has an id. An empty table gives an archive without records.

    Spark's own text writer stores the members, so a lost task leaves no partial files.
    """
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url).cast("string").alias("target_uri"),
        F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8").alias("payload"),
    ).withColumns({"payload_digest": F.sha1("payload"), "payload_length": F.octet_length("payload").cast("long")})
    long_enough = F.col("payload_length") >= least_revisit
    copied = (
        rows.where(long_enough)
        .groupBy("payload_digest")
        .agg(F.max("id").alias("head"), F.count("*").alias("copies"))
        .where("copies > 1 and head is not null")
        .select(F.col("payload_digest").alias("key"), "head")
    )
    # Short payloads get keys that match nothing and spread over all tasks.
    key = F.when(long_enough, F.col("payload_digest")).otherwise(F.concat(F.lit("-"), F.hash("id", "target_uri").cast("string")))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("null")))
    revisit = F.col("head").isNotNull() & ~F.col("id").eqNullSafe(F.col("head"))
    records = rows.withColumn("key", key).join(copied, "key", "left").select(
        urn("id").alias("record_id"),
        F.when(revisit, urn("head")).alias("refers_to"),
        "target_uri",
        "payload_digest",
        "payload_length",
        F.when(revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    members = records.mapInArrow(_members, "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(path)


class ByteRange:
    """Reads a file in blocks; only the last two stay in memory."""

    def __init__(self, file, size: int, block: int = 1 << 20):
        self.file, self.size, self.block, self.kept = file, size, block, {}

    def read(self, at: int, n: int) -> bytes:
        """Up to ``n`` bytes from ``at``; fewer at the end of a block or of the file."""
        number = at // self.block
        if number not in self.kept:
            self.file.seek(number * self.block)
            self.kept = dict([*self.kept.items()][-1:]) | {number: self.file.read(self.block)}
        data = self.kept[number]
        return data[at - number * self.block : at - number * self.block + n]

    def find_magic(self, at: int, end: int) -> int:
        """Where the next gzip magic number starts before ``end``, or -1."""
        while at < end:
            data = self.read(at, self.block)
            # The number may lie across two blocks.
            data += self.read(at + len(data), len(MAGIC) - 1) if at + len(data) < self.size else b""
            if (found := data.find(MAGIC)) >= 0:
                return at + found if at + found < end else -1
            at += max(1, len(data) - len(MAGIC) + 1)
        return -1


def _decode(source: ByteRange, at: int) -> tuple[bytes, int] | None:
    """The WARC record in the gzip member at ``at`` and the member's end; None if there is none."""
    unpacker, parts, position = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof:
            if position >= source.size:
                return None
            data = source.read(position, 16 << 10)
            position += len(data)
            parts.append(unpacker.decompress(data))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"[: len(parts[0])]):
                return None
    except zlib.error:
        return None
    record = b"".join(parts)
    return (record, position - len(unpacker.unused_data)) if record.startswith(b"WARC/") else None


def _parse(record: bytes) -> dict:
    """Header fields and payload of a record. An HTTP response's payload is its body."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    length = fields.get("content-length", "")
    body = rest[: int(length)] if length.isdigit() else rest.removesuffix(b"\r\n\r\n")
    if fields.get("content-type", "").startswith("application/http"):
        body = body.partition(b"\r\n\r\n")[2]
    revisit = fields.get("warc-type") == "revisit"
    stated = fields.get("x-payload-length", "")
    bare = lambda v: v and v.strip("<>")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": bare(fields.get("warc-record-id")),
        "refers_to": bare(fields.get("warc-refers-to")),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_length": (int(stated) if stated.isdigit() else None) if revisit else len(body),
        "payload": body,
    }


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORD.split(","))]
    )
    for batch in batches:
        for part in batch.to_pylist():
            store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", part["path"]))
            with store.open_input_file(name) as file:
                source, at, rows, held = ByteRange(file, part["length"]), part["start"], [], 0
                while (at := source.find_magic(at, part["end"])) >= 0:
                    if found := _decode(source, at):
                        record, after = found
                        rows.append({"path": part["path"], "offset": at} | _parse(record))
                        held, at = held + len(record), after
                    else:
                        at += 1
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archive(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the WARC files below ``path``, one row each.

    Columns: ``path``, ``offset`` (of the gzip member), ``record_type``, ``record_id``,
    ``refers_to``, ``target_uri``, ``payload_digest``, ``payload_length`` and ``payload``
    (binary, empty for revisits). Fields that a record lacks are NULL. Bytes that belong
    to no valid member are skipped. An archive without records gives no rows.

    A file must be compressed record by record, as the WARC standard advises. Executors
    open the files themselves, so they must be in a shared store.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select(
        "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    ).withColumn("end", F.least(F.col("start") + range_bytes, "length"))
    # As many tasks as ranges: their rows are tiny, so Spark would put them into one.
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInArrow(_read_ranges, RECORD)
