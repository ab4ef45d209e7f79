"""Web archive of pages: exact WARC headers in one table, each distinct payload once in another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import work_path

from .documents import read_table

LEAST_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    """A name-based UUID, so that a page has the same record id in every run."""
    h = F.md5(F.concat(F.lit("page:"), page_id.cast("string")).cast("binary"))
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("3"), F.substring(h, 14, 3)),
             F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one WARC record for each row of (page_id, url, html) below the new folder ``path``.

    ``payloads`` keeps the bytes of each distinct payload once, under their SHA-256.
    ``records`` keeps the exact header of each record, WARC and HTTP lines together.
    Of pages with equal payloads of at least 1,000 bytes, that with the largest
    ``page_id`` is a response and the others revisit it; all smaller ones are responses.

    A null html is an empty payload. A null url leaves its line out, and control
    characters and spaces in one are percent-encoded, so that they can't end the line.
    Rows with one ``page_id`` count as one page if all is equal; other columns are
    left out. ``date`` is written to every record.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    named = pages.withColumn("digest", F.sha2("payload", 256))
    named.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.first("payload").alias("payload")) \
        .write.parquet(f"{path}/payloads")

    stored = pages.sparkSession.read.parquet(f"{path}/payloads").select(
        "digest", "response_id", F.sha1("payload").alias("sha1"))
    size = F.octet_length("payload").cast("long")
    described = named.select("page_id", "url", "digest", size.alias("size")).distinct().join(stored, "digest")
    revisit = (F.col("size") >= LEAST_BYTES) & (F.col("page_id") < F.col("response_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    url = F.expr(r"""array_join(transform(split(url, ''), c -> if(c rlike '^[\\x00-\\x20\\x7F]$',
                     concat('%', lpad(hex(c), 2, '0')), c)), '')""")
    url = F.when(F.col("url").rlike(r"[\x00-\x20\x7F]"), url).otherwise(F.col("url"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, f"WARC-Profile: {PROFILE}"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("response_id")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    header = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http)
    described.select("page_id", "digest", F.when(revisit, F.col("response_id")).alias("refers_to"),
                     header.alias("header")).write.parquet(f"{path}/records")


def read_payloads(spark, path: str) -> DataFrame:
    """(digest, payload, payload_bytes, payload_digest) of an archive; a payload that isn't what was stored fails."""
    stored = spark.read.parquet(f"{path}/payloads")
    right = F.sha2("payload", 256) == F.col("digest")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    return stored.select("digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                         F.when(right, F.sha1("payload")).otherwise(damaged).alias("payload_digest"))


def read_archive(spark, path: str) -> DataFrame:
    """(page_id, record_type, refers_to, header, payload_bytes, payload_digest): each record with its full payload's digest."""
    kind = F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1)
    return spark.read.parquet(f"{path}/records").join(read_payloads(spark, path).drop("payload"), "digest").select(
        "page_id", "payload_bytes", "payload_digest", kind.alias("record_type"), "refers_to", "header")


def warc_records(spark, path: str) -> DataFrame:
    """(page_id, record): the bytes of each record as they stand in a WARC file."""
    end = F.lit("\r\n\r\n").cast("binary")
    header = F.col("header").cast("binary")
    rows = spark.read.parquet(f"{path}/records")
    whole = rows.where("refers_to IS NULL").join(read_payloads(spark, path), "digest")
    return whole.where("payload_digest IS NOT NULL").select("page_id", F.concat(header, "payload", end).alias("record")) \
        .unionByName(rows.where("refers_to IS NOT NULL").select("page_id", F.concat(header, end).alias("record")))


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """All pages written to an archive and read back."""
    path = work_path(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).drop("header")
