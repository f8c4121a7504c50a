"""A content-addressed archive of web pages as WARC records.

The archive is two Parquet tables in one folder:

* ``payloads``: the bytes of every different payload once, under their SHA-256;
* ``records``: the exact header of every record, from ``WARC/1.1`` to the blank line
  before its payload, with the digest that leads to the payload.

Of pages with equal payloads the one with the smallest id is a ``response`` record;
the others are ``revisit`` records that refer to it and hold no payload. Original
records come back by joining both tables. Payloads are read back against their
digest: one that does not match stops the job.

A null page counts as empty, a null address leaves out its header field. Rows with
equal ids and payloads are copies: each has a record, the payload is kept once. A null id
is greater than any other. Further columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import fresh_folder
from cadence.sources.tables import read_table

CRLF = "\r\n"
_ID = "<urn:x-page:%s>"
_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers write it: four digits from every 20 bits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), *_BASE32)


@dataclass(frozen=True)
class Archive:
    """The two tables of an archive."""

    records: DataFrame
    payloads: DataFrame

    @staticmethod
    def open(spark: SparkSession, folder: str) -> Archive:
        return Archive(spark.read.schema("head string, payload_sha256 string").parquet(f"{folder}/records"),
                       spark.read.schema("payload_sha256 string, payload binary").parquet(f"{folder}/payloads"))

    def verified_payloads(self) -> DataFrame:
        """The payloads, each checked against the digest that it is stored under."""
        wrong = F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("payload_sha256")))
        same = F.sha2("payload", 256) == F.col("payload_sha256")
        return self.payloads.withColumn("payload", F.when(same, F.col("payload")).otherwise(wrong.cast("binary")))

    def original_records(self) -> DataFrame:
        """Every record with its header, its full payload and, as ``record``, its bytes in a WARC file.

        The record of a revisit ends after its header; its payload is that of the response.
        """
        joined = self.records.join(self.verified_payloads(), "payload_sha256")
        block = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
        return joined.select("head", "payload", F.concat(
            F.encode("head", "utf-8"), block, F.lit(b"\r\n\r\n")).alias("record"))


def header_field(name: str) -> Column:
    """A field of a record's header, null if it has none."""
    return F.nullif(F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))


def _head(captured: str) -> Column:
    """The header of a record: WARC fields, then the HTTP header that belongs to its block."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit(CRLF * 2))
    revisit = F.col("record_type") == "revisit"
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    name = lambda column: F.format_string(_ID, F.col(column).cast("string"))
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [("WARC-Type", F.col("record_type")), ("WARC-Record-ID", name("page_id")), ("WARC-Date", F.lit(captured)),
              ("WARC-Target-URI", address), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
              ("WARC-Refers-To", F.when(revisit, name("first_id"))),
              ("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
              ("Content-Type", F.lit("application/http;msgtype=response")), ("Content-Length", length.cast("string"))]
    lines = [F.concat(F.lit(f"{field}: "), value) for field, value in fields]  # null without a value
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), http)


def write_archive(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z",
                  revisit_bytes: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) in a new folder.

    Payloads smaller than ``revisit_bytes`` are always responses. ``captured`` is the
    time that the records give.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha2(payload, 256).alias("payload_sha256")
    kind = pages.select("page_id").schema[0].dataType.simpleString()
    described = fresh_folder(spark, "described-pages")
    pages.select("page_id", "url", digest, sha1_base32(payload).alias("payload_digest"),
                 F.octet_length(payload).cast("long").alias("payload_bytes")).write.parquet(described)
    known = spark.read.schema(f"page_id {kind}, url string, payload_sha256 string, payload_digest string, "
                              "payload_bytes long").parquet(described)
    first = known.groupBy("payload_sha256").agg(F.min("page_id").alias("first_id"))
    again = ~F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("payload_bytes") >= revisit_bytes)
    (known.join(first, "payload_sha256").withColumn("record_type", F.when(again, "revisit").otherwise("response"))
     .select(_head(captured).alias("head"), "payload_sha256").write.parquet(f"{folder}/records"))
    # Joined by page, so that a payload which many pages share does not gather in one task.
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page")
    full = pages.select(page, digest, F.encode(payload, "utf-8").alias("payload"))
    kept = first.select(F.col("first_id").alias("page_id"), "payload_sha256").select(page, "payload_sha256")
    (full.join(kept, ["page", "payload_sha256"], "left_semi").dropDuplicates(["page", "payload_sha256"])
     .select("payload_sha256", "payload").write.parquet(f"{folder}/payloads"))


def read_pages(archive: Archive, id_type: str = "bigint") -> DataFrame:
    """What the archive says of each page: size and digest of its full payload, and how it is kept."""
    full = archive.verified_payloads().select("payload_sha256", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                              sha1_base32(F.col("payload")).alias("payload_digest"))
    page = lambda field: F.regexp_extract(header_field(field), r"^<urn:x-page:(-?\d+)>$", 1).try_cast(id_type)
    return archive.records.join(full, "payload_sha256").select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        header_field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list them from the archive."""
    target = fresh_folder(spark, "web-archive")
    write_archive(read_table(spark, folder, "pages"), target)
    return read_pages(Archive.open(spark, target))


#: The same list straight from the pages, without the digest, whose base32 form SQL lacks.
ARCHIVED_PAGES_SQL = """
SELECT page_id, octet_length(encode(coalesce(html, ''))) AS payload_bytes,
       CASE WHEN page_id = min(page_id) OVER same THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(min(page_id) OVER same, page_id) AS refers_to
FROM pages WINDOW same AS (PARTITION BY coalesce(html, ''))
"""
