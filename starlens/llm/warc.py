"""Write pages as WARC archives and read archives back in parallel.

An archive is one chain of records: each header gives the length of its block
and so the place of the next record. The text ``WARC/1.1`` may also stand inside a
payload, so finding it proves nothing. Reading therefore takes three steps:

1. Tasks scan ranges of the files and note every place that looks like a
   record, with the place where its chain leaves the range.
2. Pointer jumping from the start of each file keeps the places that the
   real chain enters; the length of the jumps doubles in each round.
3. Tasks walk through their range from that place and read the records.

Tasks open the archives with :mod:`pyarrow.fs`, so the shared folder may be any store
it knows. Pages themselves are read by Spark alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.joins import stored_small
from starlens.operators.ordering import materialize

RANGE_BYTES = 32 << 20
RANGES_PER_TASK = 8
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GAP = b"\r\n\r\n"
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*(?=\r\n)", re.I)
_ID = "urn:page:"
_PIECE = 1 << 20


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string in base 32, as WARC headers carry it."""
    digest = F.sha1(payload)
    quarters = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*quarters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0, written_at: datetime | None = None
) -> None:
    """Write one record for each row into archives under ``folder``, which must not exist.

    Of rows with equal payloads of at least ``least_bytes`` bytes the smallest
    id becomes a response and the others revisits without a payload. Null
    payloads are empty, null URLs are left out, and control characters and
    blanks in URLs are escaped. Rows without an id are always responses; so are
    all rows that share the smallest id.
    """
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.select("*", base32_sha1(F.col("payload")).alias("digest"))
    copies = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first_id"), F.count("id").alias("copies"))
    rows = rows.join(stored_small(copies.where("copies > 1").select("digest", "first_id")), "digest", "left")
    revisit = F.coalesce((F.col("id") != F.col("first_id")) & (F.octet_length("payload") >= least_bytes), F.lit(False))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))
    target = F.replace(F.regexp_replace("url", r"[\x00-\x1f\x7f]", ""), F.lit(" "), F.lit("%20"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        F.lit(f"\r\nWARC-Date: {date}"), line("WARC-Target-URI", target),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit(f"\r\nWARC-Refers-To: <{_ID}"), F.col("first_id"), F.lit(">"),
        )).otherwise(F.lit("\r\nContent-Type: application/http; msgtype=response")),
        F.lit("\r\nContent-Length: "), F.octet_length("block"), F.lit("\r\n\r\n"), F.col("block"),
    )
    # A record ends with two empty lines, which is what the text writer puts between its rows.
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", _GAP.decode()).text(folder)


class _Archive:
    """One archive file, read by position."""

    def __init__(self, path: str):
        uri = re.sub(r"^file:/(?!//)", "file:///", path) if re.match(r"\w+:/", path) else f"file://{path}"
        store, inner = pyarrow.fs.FileSystem.from_uri(uri.replace("%", "%25"))
        self._file = store.open_input_file(inner)
        self.size = self._file.size()
        self._at, self._data = 0, b""

    def read(self, at: int, size: int) -> bytes:
        """Bytes from ``at`` on, fewer at the end of the file."""
        if not (self._at <= at and at + size <= self._at + len(self._data)):
            self._at, self._data = at, self._file.read_at(max(size, _PIECE), at)
        return self._data[at - self._at : at - self._at + size]

    def record(self, at: int) -> tuple[bytes, int, int] | None:
        """The header of the record at ``at``, the start of its block and that of the next record."""
        size = 1024
        while (end := (head := self.read(at, size)).find(_GAP)) < 0:
            if len(head) < size:
                return None
            size *= 4
        length = _LENGTH.search(head, 0, end + 2)
        if not _MAGIC.match(head) or not length:
            return None
        block = at + end + len(_GAP)
        after = block + int(length[1]) + len(_GAP)
        return (head[:end], block, after) if after <= self.size else None


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every place in a range that looks like a record, where its chain leaves the range."""
    for batch in batches:
        for path, low, high in zip(*(batch.column(c).to_pylist() for c in ("path", "low", "high"))):
            archive, places = _Archive(path), []
            for at in range(low, high, _PIECE):
                stop = min(high, at + _PIECE)
                places += [at + m.start() for m in _MAGIC.finditer(archive.read(at, stop - at + 9)) if at + m.start() < stop]
            leaves: dict[int, int] = {}
            for place in reversed(places):
                if record := archive.record(place):
                    leaves[place] = leaves.get(record[2], record[2] if record[2] >= high else -1)
            kept = [(p, to) for p, to in leaves.items() if to >= 0]
            columns = [pa.array([path] * len(kept), pa.string()), *(pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["path", "place", "next"])


def _header(head: bytes, name: bytes) -> str | None:
    line = re.search(rb"\r\n" + name + rb":[ \t]*([^\r\n]*)", head, re.I)
    return line[1].decode("utf-8", "replace").strip() if line else None


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``folder``.

    Columns: ``path``, ``place``, ``record_type``, ``record_id``, ``refers_to``,
    ``url``, ``payload_bytes``, ``payload_digest`` (SHA-1 in base 32, of the bytes
    read) and, unless ``payloads`` is false, ``payload``. Revisits have the
    digest of their header and no length or payload. Text that merely looks
    like a record is skipped. Where a damaged record breaks the chain, the rest of that
    file is left out. Empty files have no records.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "length").where("length > 0")
    low = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "length", low.alias("low")).select("path", "low", F.least("length", F.col("low") + range_bytes).alias("high"))
    ranges = materialize(ranges)
    # A range is one tiny row, so Spark would merge them all into one task unless told their number.
    pieces = ranges.count()
    tasks = max(1, pieces // RANGES_PER_TASK, min(pieces, spark.sparkContext.defaultParallelism))
    jumps = materialize(ranges.repartition(tasks, "path", "low").mapInArrow(_links, "path string, place long, next long"))
    entries = files.select("path", F.lit(0).cast("long").alias("place"))
    count = 0
    while (now := (entries := materialize(entries)).count()) > count:
        count = now
        entries = entries.union(entries.join(jumps, ["path", "place"]).select("path", F.col("next").alias("place"))).distinct()
        onward = jumps.select("path", F.col("place").alias("next"), F.col("next").alias("after"))
        jumps = materialize(jumps.join(onward, ["path", "next"], "left").select("path", "place", F.coalesce("after", "next").alias("next")))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, place, high in zip(*(batch.column(c).to_pylist() for c in ("path", "place", "high"))):
                archive, rows, held = _Archive(path), [], 0
                while place < high and (record := archive.record(place)):
                    rows.append(_record(archive, path, place, *record, payloads))
                    held += len(rows[-1].get("payload") or b"")
                    place = record[2]
                    if held > 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    fields = [("path", pa.string()), ("place", pa.int64()), *((n, pa.string()) for n in ("record_type", "record_id", "refers_to", "url")), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    arrow_schema = pa.schema(fields + [("payload", pa.binary())] * payloads)
    schema = "path string, place long, record_type string, record_id string, refers_to string, url string, payload_bytes long, payload_digest string"
    starts = entries.withColumn("low", F.col("place") - F.col("place") % range_bytes).join(ranges, ["path", "low"])
    return starts.repartition(tasks, "path", "low").select("path", "place", "high").mapInArrow(walk, schema + ", payload binary" * payloads)


def _record(archive: _Archive, path: str, place: int, head: bytes, block: int, after: int, payloads: bool) -> dict:
    row = {"path": path, "place": place, "record_type": _header(head, b"warc-type"), "url": _header(head, b"warc-target-uri")}
    row |= {k: (_header(head, n) or "").strip("<>") or None for k, n in (("record_id", b"warc-record-id"), ("refers_to", b"warc-refers-to"))}
    if row["record_type"] == "revisit":
        return row | {"payload_digest": (_header(head, b"warc-payload-digest") or "").removeprefix("sha1:")}
    content = archive.read(block, after - block - len(_GAP))
    if b"application/http" in (_header(head, b"content-type") or "").encode():
        content = content.partition(_GAP)[2]
    digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
    return row | {"payload_bytes": len(content), "payload_digest": digest} | ({"payload": content} if payloads else {})


def archived_pages(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """What the archives under ``folder`` say about each page that :func:`write_archives` wrote.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type`` and, for revisits, ``refers_to``.
    """
    number = lambda c: F.when(F.length(c) > len(_ID), F.substring(c, len(_ID) + 1, 100)).cast(id_type)
    records = materialize(read_archives(spark, folder, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")))
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes")
    full = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    return records.where("record_type = 'response'").unionByName(revisits.join(full, ["refers_to", "payload_digest"], "left"))
