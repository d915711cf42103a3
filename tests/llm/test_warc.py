"""Archives hold every page once and give it back."""

import hashlib

import pytest
import zstandard
from pyspark.sql import functions as F

from paylens.llm import warc
from paylens.llm.warc import archive_pages, read_archives, revisits, write_archives


def test_round_trip(spark):
    long = "<p>" + "long page " * 200_000
    rows = [(k, f"http://x.example/{k}", f"<html>page {k % 40} " + "word " * 50) for k in range(120)]
    rows += [(200, None, None), (201, "http://a\r\nb", ""), (202, "u", "short"), (203, "u", "short"), (204, "u", long),
             (None, "u", "no id"), (3, "u", rows[3][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("Refers_to", F.lit("old"))
    got = archive_pages(pages).collect()
    assert len(got) == len(rows)
    html = {i: h or "" for i, _, h in rows}
    first = {}
    for i, h in sorted((i, h) for i, h in html.items() if i is not None):
        first.setdefault(h, i)
    for r in got:
        payload = html[r.page_id].encode()
        assert r.payload_digest == hashlib.sha256(payload).hexdigest() and r.payload_bytes == len(payload)
        repeats = len(payload) >= 100 and first[html[r.page_id]] != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", first[html[r.page_id]]) if repeats else ("response", None))
        assert bytes(r.payload) == (b"" if repeats else payload)
    assert archive_pages(pages.limit(0)).count() == 0


def test_several_archives_and_single_records(spark, tmp_path):
    rows = [(k, "u", f"<html>{k} " + "text of the page " * 20) for k in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    index = write_archives(revisits(pages), f"file://{tmp_path}", archive_bytes=50_000, sample_bytes=20_000,
                           dictionary_bytes=2_000)
    assert index.select("archive").distinct().count() > 2
    records = read_archives(index).withColumn("task", F.spark_partition_id())
    assert records.count() == 400 and records.select("task").distinct().count() > 1
    one = index.where("page_id = 321").first()
    with open(one.archive.removeprefix("file://"), "rb") as f:
        content = f.read()
    kept = content[8 : 8 + int.from_bytes(content[4:8], "little")]
    record = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(kept)).decompress(
        content[one.offset : one.offset + one.length]
    )
    assert b"<urn:page:321>" in record and b"<html>321 " in record


def test_damaged_payloads_are_errors():
    page = {"page_id": 1, "url": "u", "html": "some text", "record_type": "response", "refers_to": None,
            "payload_digest": hashlib.sha256(b"some text").hexdigest()}
    record = warc._record(page)
    assert warc._parsed(record)["payload"] == b"some text"
    with pytest.raises(ValueError, match="damaged"):
        warc._parsed(record.replace(b"some text", b"same text"))
