"""Archives give back what was written, and damage in them is found."""

import gzip
import hashlib
from base64 import b32encode

import pytest

from marquee.llm.warc import archived_pages, page_records, read_archives, record, write_archives
from marquee.session import work_dir
from tests.conftest import data_dir

PAGES = "page_id long, url string, html string"


def expected(pages):
    """What the archives should hold of each page, worked out with a dictionary."""
    first, out = {}, []
    for page, _, html in pages:
        data = (html or "").encode()
        if len(data) >= 100 and page is not None:
            first[data] = min(first.get(data, page), page)
    for page, _, html in pages:
        data = (html or "").encode()
        other = first.get(data, page)
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "response" if other == page else "revisit", None if other == page else other))
    return sorted(out, key=str)


def test_the_odd_pages_come_back_from_their_archives(spark):
    tables = data_dir("odd")
    pages = [tuple(r) for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html").collect()]
    found = archived_pages(spark, tables)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(pages)


def test_contents_addresses_and_references_survive(spark):
    copied, short = "né " * 50, "x" * 99
    rows = [(9, "http://a.example/ä b", copied), (4, None, copied), (4, "http://b.example", copied), (None, "u\r\nWARC-Type: fake", copied), (1, "u", short), (2, "u", short), (3, "", None), (5, "u", ""), (6, "u", "long \r\n\r\n" * 300_000)]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    archives = write_archives(page_records(pages), work_dir(spark, "archives"), archive_bytes=1000)
    assert archives.selectExpr("sum(records)").first()[0] == len(rows) and archives.count() > 1
    found = read_archives(archives).collect()
    assert all(r.intact for r in found)
    key = lambda r: (r[0] or "", r[1] or "", r[2] or "")
    kept = sorted(((r.record_id if r.record_id.startswith("urn:page") else None, r.url, r.refers_to, None if r.payload is None else bytes(r.payload).decode()) for r in found), key=key)
    wanted = [(f"urn:page:{page}" if page else None, url and url.replace("\r\n", " "), "urn:page:4" if html == copied and page != 4 else None, None if html == copied and page != 4 else html or "") for page, url, html in rows]
    assert [(a, b or None, c, d) for a, b, c, d in kept] == [(a, b or None, c, d) for a, b, c, d in sorted(wanted, key=key)]


def test_damage_is_found(spark, tmp_path):
    date = "2024-01-01T00:00:00Z"
    good = gzip.decompress(record("urn:x:1", "u", b"some content", None, date))
    other = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:2>\r\nWARC-Payload-Digest: sha1:" + b32encode(hashlib.sha1(b"abc").digest())
    other += b"\r\nContent-Length: 3\r\n\r\n"
    records = [good, good.replace(b"some", b"same"), good[:-3], other + b"abc\r\n\r\n", other + b"abd\r\n\r\n"]
    whole = b"".join(map(gzip.compress, records))
    (tmp_path / "one.warc.gz").write_bytes(whole)
    (tmp_path / "cut.warc.gz").write_bytes(whole[:-20])
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    found = read_archives(spark.createDataFrame([(f"{tmp_path}/one.warc.gz",), (f"{tmp_path}/empty.warc.gz",)], "path string")).collect()
    assert [r.intact for r in found] == [True, False, False, True, False]
    with pytest.raises(Exception, match="ends within a record"):
        read_archives(spark.createDataFrame([(f"{tmp_path}/cut.warc.gz",)], "path string")).collect()


def test_no_pages_give_no_records(spark):
    pages = spark.createDataFrame([], PAGES)
    assert read_archives(write_archives(page_records(pages), work_dir(spark, "archives"))).count() == 0
