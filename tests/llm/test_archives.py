"""Web archives: what is written is read back, in chunks and with the right digests."""

import base64
import gzip
import hashlib

import pytest

from moodtally.llm import archives, queries
from moodtally.session import run_dir

PAGES = "record_id long, uri string, payload string, data string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_payloads_come_back_in_chunks(spark, scratch):
    # The first payload looks like an archive itself.
    texts = {1: "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9, 2: "äöü" * 80, 3: "a\n" * 64, 4: "x" * 128, 5: "\r\n\r\n"}
    table = spark.createDataFrame([(i, f"u\r\n{i}", t, "mine") for i, t in texts.items()], PAGES)
    archives.write_archives(table, scratch, chunk_bytes=64)
    chunks = sorted(archives.read_chunks(spark, scratch, chunk_bytes=50).collect(), key=lambda r: (r.record_id, r.chunk))
    for i, text in texts.items():
        own = [r for r in chunks if r.record_id == f"<urn:record:{i}>"]
        assert [r.chunk for r in own] == list(range(len(own))) and {r.uri for r in own} == {f"u  {i}"}
        payload = b""
        for r in own:
            assert len(r.data) <= 50
            payload += r.data
            assert (r.payload_bytes, r.payload_digest) == (len(payload), digest(payload))
        assert payload == text.encode() and [r.last for r in own] == [False] * (len(own) - 1) + [True]


def test_equal_payloads_are_written_once(spark, scratch):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "short"), (4, "u", "short"), (5, "u", "long enough"), (6, "u", "long enough"),
            (6, "u", "long enough"), (None, "u", "long enough"), (7, "u", "long enough")]
    table = spark.createDataFrame([(*r, "mine") for r in rows], PAGES)
    archives.write_archives(table, scratch, least_bytes=6)
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in archives.read_chunks(spark, scratch, with_data=False).collect())
    name = "<urn:record:{}>".format
    assert got == [
        *((name(i), "response", None, n) for i, n in ((1, 0), (2, 0), (3, 5), (4, 5))),
        *((name(i), "revisit", name(7), 11) for i in (5, 6, 6)),
        (name(7), "response", None, 11),
        (f"<urn:sha1:{digest(b'long enough')}>", "response", None, 11),
    ]


def test_no_pages_and_cut_files(spark, scratch):
    table = spark.createDataFrame([(1, "u", "a" * 100, "")], PAGES)
    archives.write_archives(table.limit(0), f"{scratch}/empty")
    assert archives.read_chunks(spark, f"{scratch}/empty").count() == 0
    archives.write_archives(table.coalesce(1), f"{scratch}/whole")
    (line,) = spark.read.text(f"{scratch}/whole", wholetext=True).collect()
    # An archive of several gzip members whose second record is cut short.
    spark.createDataFrame([(line.value + line.value[:-60],)], "value string").coalesce(1).write.option("compression", "gzip").text(f"{scratch}/cut")
    got = archives.read_chunks(spark, f"{scratch}/cut", chunk_bytes=32).collect()
    assert [r.last for r in got].count(True) == 1 and got[3].last and got[3].payload_bytes == 100


def test_members_of_one_file(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record % 1) + gzip.compress(record % 2))
    got = archives.read_chunks(spark, str(tmp_path)).collect()
    assert [(r.record_id, r.record_type, bytes(r.data)) for r in got] == [("<urn:x:1>", "resource", b"abc"), ("<urn:x:2>", "resource", b"abc")]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_archive_of_all_pages(spark, data_root, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{data_root}/{folder}/pages.parquet").collect()]
    latest = {}
    for i, payload in pages:
        latest[payload] = max(i, latest.get(payload, i))
    expected = [
        (i, len(p), digest(p), *(("response", None) if latest[p] == i else ("revisit", latest[p]))) for i, p in pages
    ]
    assert sorted(map(tuple, queries.archive_pages(spark, f"{data_root}/{folder}").collect())) == sorted(expected)
