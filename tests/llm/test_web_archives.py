"""Web archives: a round trip of made-up pages, and the repair of a crawler's single gzip stream."""

from __future__ import annotations

import gzip

import pytest

from rechargeflow.llm import web_archives as archives
from rechargeflow.session import work_dir


def test_pages_come_back_and_copies_are_revisits(spark):
    html = {1: "<p>é</p>", 2: "<p>same</p>", 3: "", 4: None, 5: "<p>same</p>", 2**60 + 1: "<p>same</p>", 8: "x\r\n\r\ny" * 90_000}
    rows = [(i, f"http://a.example/{i} ü\r\nWARC-Type: x" if i % 2 else None, text, "kept") for i, text in html.items()]
    rows += [(8, None, html[8], "kept"), (None, "http://b.example", "<p>same</p>", "kept")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    folder = work_dir(spark, "archives")
    written = archives.write_archives(pages, f"{folder}/streams", archive_bytes=1000)
    index = archives.normalise_archives(archives.repeated_payloads(written), f"{folder}/records")
    found = archives.read_archives(index).collect()
    original = {2: 2**60 + 1, 5: 2**60 + 1, None: 2**60 + 1, 3: 4}
    text = {str(i): t or "" for i, t in html.items()} | {None: "<p>same</p>"}
    assert len(found) == len(rows)
    for r in found:
        refers = original.get(r.page_id and int(r.page_id))
        assert (r.record_type, r.refers_to) == (("revisit", str(refers)) if refers else ("response", None))
        assert r.payload_bytes == len(text[r.page_id].encode()) and r.html == (None if refers else text[r.page_id])
    assert archives.read_archives(index.limit(0)).count() == 0
    assert archives.write_archives(pages.limit(0), f"{folder}/none").count() == 0


def test_one_stream_becomes_members_that_can_be_read_alone(spark, tmp_path):
    records = [archives.record_bytes({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:x:info>"}, b"software: made up\r\n"),
               *(archives.record_bytes({"WARC-Type": "request", "WARC-Record-ID": f"<urn:x:{i}>"}, b"GET / HTTP/1.1\r\n" * i) for i in range(20))]
    crawl = tmp_path / "crawl.warc.gz"
    # Two members in one file, as some crawlers leave them after a restart.
    crawl.write_bytes(gzip.compress(b"".join(records[:9])) + gzip.compress(b"".join(records[9:])))
    listed = spark.createDataFrame([(str(crawl), None, None)], "archive string, position long, refers_to string")
    index = archives.normalise_archives(listed, str(tmp_path / "new")).orderBy("offset").collect()
    data = (tmp_path / "new" / "crawl.warc.gz").read_bytes()
    assert [gzip.decompress(data[r.offset : r.offset + r.length]) for r in index] == records
    sidecar = (tmp_path / "new" / "crawl.warc.gz.idx").read_text().splitlines()
    assert sidecar == [f"{r.offset} {r.length} {name}" for r, name in zip(index, ["<urn:x:info>", *(f"<urn:x:{i}>" for i in range(20))])]
    assert sorted(p.name for p in (tmp_path / "new").iterdir()) == ["crawl.warc.gz", "crawl.warc.gz.idx"]


@pytest.mark.parametrize("data, error", [(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc", EOFError), (b"WARC/1.1\r\nA: b", EOFError), (b"HTTP/1.1", ValueError)])
def test_broken_records_are_reported(data, error):
    with pytest.raises(error):
        archives.read_record(archives.BytesIO(data))
