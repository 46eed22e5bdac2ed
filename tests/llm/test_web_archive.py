"""Archives read back whole, as files of the format and record by record."""

import base64
import hashlib
import io

import zstandard

from climstar.llm.web_archive import archive_pages, read_bundles, write_bundles

SCHEMA = "page_id long, url string, html string, key string"
PAGES = [(1, "http://a", "same", "k"), (2, None, "same", "k"), (5, "http://b\n", "same", "k"),
         (3, "http://c", None, "k"), (4, "http://d", "", None), (None, "http://e", "é\r\n\r\nx", "k"),
         (6, "http://f", "long " * 100_000, "k")]


def test_records_come_back_with_revisits(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    rows = {r.record_id: r for r in read_bundles(archive_pages(pages)).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html, _ in PAGES:
        payload, r = (html or "").encode(), rows[page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = {1: 5, 2: 5, 3: 4}.get(page_id)
        assert (r.record_type, r.refers_to) == ("revisit" if first else "response", first)
        assert r.payload == (None if first else payload)


def test_small_payloads_can_stay_responses(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    kinds = {r.record_id: r.record_type
             for r in read_bundles(archive_pages(pages, min_revisit_bytes=4)).collect()}
    assert {i for i, k in kinds.items() if k == "revisit"} == {1, 2}
    assert kinds[3] == kinds[4] == "response"


def test_bundles_are_plain_archives_with_a_seek_table(spark):
    rows = [(i, f"http://{i}", f"page {i} ".encode() * 50, None) for i in range(60)]
    bundles = write_bundles(
        spark.createDataFrame(rows, "record_id long, url string, payload binary,"
                              " refers_to long").coalesce(1),
        frame_bytes=2000, bundle_bytes=12_000).cache()
    found = bundles.collect()
    assert len(found) > 1
    plain = b""
    for r in found:
        reader = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(r.data), read_across_frames=True)
        plain += reader.read()
        assert len({p.frame for p in r.records}) > 1
    assert plain.count(b"WARC/1.1\r\n") == 60 and b"page 59 " in plain
    one = read_bundles(bundles, lambda r: r.record_id == 37).collect()
    assert [r.payload for r in one] == [rows[37][2]]


def test_no_pages_no_records(spark):
    assert read_bundles(archive_pages(spark.createDataFrame([], SCHEMA))).count() == 0
