"""Conversion of small ARC files written by hand. All content is made up."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from furrow.llm import archives


def arc(path, version, documents):
    fields = "URL IP-address Archive-date Content-type Archive-length"
    about = f"{version} 0 Example\n{fields}\n".encode()
    more = "200 - - 0 f.arc " if version == 2 else ""
    out = f"filedesc://f.arc 0.0.0.0 19990101000000 text/plain {more}{len(about)}\n".encode() + about
    parts = [out]
    for url, date, body in documents:
        parts.append(f"\n{url} 192.0.2.7 {date} text/html {more}{len(body)}\n".encode() + body)
    path.write_bytes(b"".join(gzip.compress(p) for p in parts))


def test_both_versions_and_revisits(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + b"\xff\x00 line\n\n" * 20
    arc(tmp_path / "a.arc.gz", 1, [("http://a/", "19990102030405", page), ("dns:a", "19990102030405", b"plain\nbytes"), ("http://e/", "bad", b"")])
    arc(tmp_path / "b.arc.gz", 2, [("http://b/", "20000102030405", page)])
    records = archives.read_arc(spark, str(tmp_path / "*.arc.gz"))
    rows = archives.as_warc(records, F.ascii(F.substring("url", -2, 1)).cast("long"))
    archives.write_warc(rows, str(tmp_path / "warc"))
    got = {r.url: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    body = page.partition(b"\r\n\r\n")[2]
    assert got["http://a/"].payload == body and got["http://a/"].warc_date == "1999-01-02T03:04:05Z"
    assert (got["http://b/"].record_type, got["http://b/"].refers_to, got["http://b/"].payload_bytes) == ("revisit", ord("a"), len(body))
    assert got["http://b/"].payload_digest == got["http://a/"].payload_digest == hashlib.sha256(body).hexdigest()
    assert got["dns:a"].payload == b"plain\nbytes" and got["http://e/"].payload_bytes == 0 and got["http://e/"].warc_date == "1970-01-01T00:00:00Z"
    assert len({r.warc_id for r in got.values()}) == 4


def test_wrong_length_is_an_error(spark, tmp_path):
    arc(tmp_path / "a.arc.gz", 1, [("http://a/", "19990102030405", b"12345")])
    data = gzip.decompress((tmp_path / "a.arc.gz").read_bytes()).replace(b"text/html 5", b"text/html 3")
    (tmp_path / "a.arc.gz").write_bytes(gzip.compress(data))
    with pytest.raises(Exception, match="right after a declared length"):
        archives.read_arc(spark, str(tmp_path / "a.arc.gz")).collect()
