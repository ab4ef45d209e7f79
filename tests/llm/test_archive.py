"""Web archive: records parsed back from their bytes, on pages made up for the tests."""

import hashlib
import re

from cohortlens.llm.archive import read_archive, warc_records, write_archive

LONG = "<p>" + "é" * 600 + "</p>"
PAGES = [(1, "http://a/1", LONG), (2, "http://a/2", LONG), (7, "http://a/7", LONG), (3, "http://b", "<p>short</p>"),
         (4, "http://b", "<p>short</p>"), (5, None, None), (6, "http://c/x y\r\nWARC-Type: revisit\t", ""),
         (8, "http://a/8", LONG + "\r\n\r\n")]


def parsed(record):
    """Type, address, body of a record, after checking its lengths and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block, end = rest[:int(fields["Content-Length"])], rest[int(fields["Content-Length"]):]
    assert end == b"\r\n\r\n"
    http, _, body = block.partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        assert int(re.search(rb"Content-Length: (\d+)", http)[1]) == len(body)
        assert fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(body).hexdigest()
    return fields, body


def test_round_trip(spark, scratch):
    write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3), f"{scratch}/a")
    records = {r.page_id: parsed(bytes(r.record)) for r in warc_records(spark, f"{scratch}/a").collect()}
    ids = {page: fields["WARC-Record-ID"] for page, (fields, _) in records.items()}
    assert len(set(ids.values())) == len(PAGES)
    for page, url, html in PAGES:
        fields, body = records[page]
        revisit = page in (1, 2)
        assert fields["WARC-Type"] == ("revisit" if revisit else "response")
        assert fields.get("WARC-Refers-To") == (ids[7] if revisit else None)
        assert body == (b"" if revisit else (html or "").encode())
        assert fields.get("WARC-Target-URI") == (url and re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 4
    for r in read_archive(spark, f"{scratch}/a").collect():
        body = (dict((p, h) for p, _, h in PAGES)[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if r.page_id in (1, 2) else ("response", None))


def test_repeated_rows_and_empty_table(spark, scratch):
    schema = "page_id long, url string, html string, digest string"
    write_archive(spark.createDataFrame([(1, "u", LONG, "x")] * 3, schema), f"{scratch}/b")
    assert [r.record_type for r in read_archive(spark, f"{scratch}/b").collect()] == ["response"]
    write_archive(spark.createDataFrame([], schema), f"{scratch}/c")
    assert read_archive(spark, f"{scratch}/c").collect() == []
