"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block that says how many fields the line
before each document has; the last of them is the document's length, which is
taken at its word. WARC identifiers, dates, types and digests are made from
what these lines and the documents hold. Archives are read as a stream of
lines, so a task holds one document at a time. Files compressed with gzip, in
one part or one for each record, are read whole by one task each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.tables import materialize

#: Fields of the line before each document, by version.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "type", "length"],
    b"2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"],
}
_ROWS = 200


class _Stream:
    """Lines and byte runs of the files in a partition, in order."""

    def __init__(self, batches):
        self.rows = ((f, v) for b in batches for f, s, v in self._checked(b))
        self.file, self.line = next(self.rows, (None, None))

    @staticmethod
    def _checked(batch):
        for name, start, value in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), batch.column("value")):
            if start:
                raise ValueError(f"{name} was split between tasks; compress it with gzip or raise spark.sql.files.maxPartitionBytes")
            yield name, start, value.as_py()

    def next_line(self) -> bytes | None:
        """The next line of the current file, or None at its end."""
        line, name = self.line, self.file
        if line is None:
            return None
        self.file, self.line = next(self.rows, (None, None))
        if self.file != name:
            self.pending = self.file, self.line
            self.file, self.line = name, None
        return line

    def next_file(self) -> bool:
        self.file, self.line = self.__dict__.pop("pending", (None, None))
        return self.file is not None

    def read(self, length: int) -> bytes:
        parts, need = [], length
        while need > 0:
            line = self.next_line()
            if line is None:
                raise ValueError(f"{self.file} ends {need} bytes before a declared length does")
            line += b"\n"
            parts.append(line[:need])
            if len(line) > need:
                self._back(line[need:-1])
            need -= len(line)
        return b"".join(parts)

    def _back(self, rest: bytes) -> None:
        if rest not in (b"", b"\r"):
            raise ValueError(f"{self.file} has data right after a declared length")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def _parsed(spark: SparkSession, path: str, parse, schema: str, arrow: pa.Schema) -> DataFrame:
    def run(batches):
        stream, held = _Stream(batches), []
        while stream.file is not None:
            for record in parse(stream):
                held.append(record)
                if len(held) == _ROWS:
                    yield pa.RecordBatch.from_pylist(held, arrow)
                    held = []
            if not stream.next_file():
                break
        yield pa.RecordBatch.from_pylist(held, arrow)

    return _lines(spark, path).mapInArrow(run, schema)


def _arc_records(stream: _Stream) -> Iterator[dict]:
    head = stream.next_line()
    if head is None or not head.startswith(b"filedesc:"):
        raise ValueError(f"{stream.file} has no ARC version block")
    version = stream.read(int(head.rsplit(b" ", 1)[1])).split(b" ", 1)[0].strip()
    fields = ARC_FIELDS.get(version)
    if fields is None:
        raise ValueError(f"{stream.file}: unknown ARC version {version!r}")
    while (line := stream.next_line()) is not None:
        if not line.strip():
            continue
        values = dict(zip(fields, line.rstrip(b"\r").rsplit(b" ", len(fields) - 1)))
        document = stream.read(int(values["length"]))
        header, payload = b"", document
        if document.startswith(b"HTTP/"):
            header, found, payload = document.partition(b"\r\n\r\n")
            header += found
        text = lambda k: values[k].decode("utf-8", "replace") if k in values else None
        yield {"url": text("url"), "ip": text("ip"), "date": text("date"), "content_type": text("type"), "http_header": header.decode("latin-1"), "payload": payload}


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of the ARC files, of version 1 or 2: url, ip,
    date (14 digits), content_type, http_header and payload."""
    return _parsed(spark, path, _arc_records, "url string, ip string, date string, content_type string, http_header string, payload binary",
                   pa.schema([(k, pa.string()) for k in ("url", "ip", "date", "content_type", "http_header")] + [("payload", pa.binary())]))


def record_id(key: Column) -> Column:
    """A UUID made from ``key``, the same in every run."""
    h = F.sha2(F.concat(F.lit("record:"), key.cast("string")), 256)
    part = lambda a, n: F.substring(h, a, n)
    return F.concat(F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-8"), part(14, 3), F.lit("-a"), part(18, 3), F.lit("-"), part(21, 12), F.lit(">"))


def as_warc(records: DataFrame, key: Column, min_revisit_bytes: int = 100) -> DataFrame:
    """``records`` of ``read_arc`` with what WARC needs: record_key,
    payload_bytes, payload_digest (SHA-256), record_type, refers_to, warc_id
    and warc_date.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest key is the response and the others revisit it; repeated
    smallest keys are all responses. A record without a key is never revisited.
    """
    records = records.withColumns({
        "record_key": key, "payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    repeated = records.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest").agg(
        F.min("record_key").alias("first_key"), F.count("*").alias("copies")).where("copies > 1 and first_key is not null")
    repeated = materialize(repeated.drop("copies"), "repeated-payloads")
    revisits = F.coalesce(~F.col("first_key").eqNullSafe(F.col("record_key")) & F.col("first_key").isNotNull(), F.lit(False))
    day = F.to_timestamp(F.when(F.col("date").rlike("^[0-9]{14}$"), F.col("date")), "yyyyMMddHHmmss")
    return records.join(repeated, "payload_digest", "left").withColumns({
        "record_type": F.when(revisits, "revisit").otherwise("response"), "refers_to": F.when(revisits, F.col("first_key")),
        "warc_id": record_id(F.coalesce(F.col("record_key").cast("string"), F.concat_ws(" ", "url", "date", "payload_digest"))),
        "warc_date": F.coalesce(F.date_format(day, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("1970-01-01T00:00:00Z"))}).drop("first_key")


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records`` of ``as_warc`` as gzip-compressed WARC files, one for
    each partition. A revisit holds the HTTP header only."""
    whole = F.col("record_type") == "response"
    block = F.concat(F.encode("http_header", "ISO-8859-1"), F.when(whole, F.col("payload")).otherwise(F.lit(b"")))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", F.col("warc_id")), field("WARC-Date", F.col("warc_date")),
        field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        field("WARC-Refers-To", F.when(~whole, record_id(F.col("refers_to")))),
        field("WARC-Profile", F.when(~whole, F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        field("X-Payload-Length", F.col("payload_bytes")), field("X-Source-Key", F.col("record_key")), field("X-Refers-To-Source-Key", F.col("refers_to")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), field("Content-Length", F.octet_length("block")), F.lit("\r\n"))
    # The writer ends each record with the last line feed.
    record = F.concat(head.cast("binary"), F.col("block"), F.lit(b"\r\n\r")).cast("string")
    records.withColumn("block", block).select(record.alias("value")).write.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def _warc_records(stream: _Stream) -> Iterator[dict]:
    import hashlib

    while (line := stream.next_line()) is not None:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{stream.file}: no WARC record where one should start")
        fields = {}
        while (line := stream.next_line()) and line != b"\r":
            name, _, value = line.decode("utf-8", "replace").rstrip("\r").partition(": ")
            fields[name.lower()] = value
        header, found, payload = stream.read(int(fields["content-length"])).partition(b"\r\n\r\n")
        if not found and not header.startswith(b"HTTP/"):
            payload = header
        kind = fields.get("warc-type")
        number = lambda k: int(fields[k]) if k in fields else None
        yield {"warc_id": fields.get("warc-record-id"), "record_type": kind, "url": fields.get("warc-target-uri"), "warc_date": fields.get("warc-date"),
               "record_key": number("x-source-key"), "refers_to": number("x-refers-to-source-key"),
               "payload_bytes": len(payload) if kind == "response" else number("x-payload-length"),
               "payload_digest": hashlib.sha256(payload).hexdigest() if kind == "response" else fields.get("warc-payload-digest", "").partition(":")[2],
               "payload": payload if kind == "response" else None}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the WARC files that ``write_warc`` made. The
    length and digest of a response are those of the payload as read."""
    text = ("warc_id", "record_type", "url", "warc_date", "payload_digest")
    columns = ["warc_id", "record_type", "url", "warc_date", "record_key", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kind = lambda c: "string" if c in text else "binary" if c == "payload" else "long"
    return _parsed(spark, path, _warc_records, ", ".join(f"{c} {kind(c)}" for c in columns),
                   pa.schema([(c, {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[kind(c)]) for c in columns]))
