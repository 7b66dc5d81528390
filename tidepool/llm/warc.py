"""Web captures as WARC 1.1 archives: writing, and reading back whole transactions.

A capture is three records: the request, the response (or a revisit, when an
earlier response has the same payload) and metadata that names the page. The
request and the metadata point to the response through ``WARC-Concurrent-To``;
reading joins the records by that link into one nested row per capture.

Archives are written and read by Spark's text source, one record per row, so
they may lie in any store that Spark reaches and large files are read in parts.
Every record starts with a boundary that the writer draws for the archive, as
MIME messages do: the version line and a first field with a random value, which
payloads cannot hold by accident.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
GAP = END + END
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as WARC digests are written."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), _DIGITS, _BASE32)


def new_boundary() -> str:
    """A fresh boundary for one archive."""
    return f"WARC/1.1{END}X-Archive-Boundary: {uuid.uuid4().hex}{END}"


def _line(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(END))


def _one_line(value: Column) -> Column:
    return F.regexp_replace(value, r"[\r\n]+", " ")


def _record(boundary: str, kind: Column | str, record_id: Column, url: Column, extra: list[Column], block: Column) -> Column:
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = [_line("WARC-Type", kind), _line("WARC-Record-ID", record_id), _line("WARC-Date", date)]
    target = F.when(url.isNotNull(), _line("WARC-Target-URI", _one_line(url))).otherwise("")
    length = _line("Content-Length", F.octet_length(block).cast("string"))
    return F.concat(F.lit(boundary), *head, target, *extra, length, F.lit(END), block)


def write_captures(pages: DataFrame, path: str, boundary: str, least_bytes: int = 0) -> None:
    """Write each row of ``pages(page_id, url, html)`` as a capture into the new folder ``path``.

    The payload is the page in UTF-8, empty for a null. Of pages with equal
    payloads of at least ``least_bytes`` bytes the one with the smallest
    ``page_id`` (null last) is stored as a response; the others are revisits that
    refer to it and carry its digest and length only. Every row is a capture of
    its own, rows that repeat others too; copies of a response are responses.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    rows = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        sha1_base32(payload.cast("binary")).alias("digest"),
        F.concat(F.lit("<urn:capture:"), page, F.lit(":"), F.xxhash64("url", "html").cast("string"), F.lit(":")).alias("urn"),
        F.monotonically_increasing_id().cast("string").alias("row"),
    )
    order = F.struct(F.col("page_id").isNull(), "page_id", "urn", "row")
    firsts = (
        rows.where(F.col("bytes") >= least_bytes)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.count("*").alias("_copies"), F.min(order).alias("_first"))
        .where("_copies > 1")
    )
    joined = rows.join(firsts, F.col("digest") == F.col("_digest"), "left")
    again = F.coalesce(F.col("_first.urn") != F.col("urn"), F.lit(False))
    response = F.concat("urn", "row", F.lit(":response>"))
    refers = F.when(again, _line("WARC-Refers-To", F.concat("_first.urn", "_first.row", F.lit(":response>")))).otherwise("")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(GAP),
    )
    host = _one_line(F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit("")))
    asked = _one_line(F.coalesce(F.regexp_extract("url", r"^\w+://[^/?#]*([^#]*)", 1), F.lit("")))
    concurrent = _line("WARC-Concurrent-To", response)
    records = F.array(
        _record(
            boundary, "request", F.concat("urn", "row", F.lit(":request>")), F.col("url"), [concurrent],
            F.concat(F.lit("GET "), F.when(asked == "", "/").otherwise(asked), F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(GAP)),
        ),
        _record(
            boundary, F.when(again, "revisit").otherwise("response"), response, F.col("url"),
            [_line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), refers],
            F.concat(http, F.when(again, "").otherwise(F.col("payload"))),
        ),
        _record(
            boundary, "metadata", F.concat("urn", "row", F.lit(":metadata>")), F.col("url"), [concurrent],
            F.when(F.col("page_id").isNull(), "").otherwise(_line("page-id", F.col("page_id").cast("string"))),
        ),
    )
    joined.select(F.explode(records).alias("value")).write.option("lineSep", GAP).option("compression", "gzip").text(path)


def _field(head: str, name: str) -> Column:
    """A header field's value, null if missing."""
    value = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def read_records(spark: SparkSession, path: str, boundary: str) -> DataFrame:
    """Records of an archive: ``(type, record_id, concurrent_to, refers_to, url, digest, block)``.

    ``boundary`` is what every record starts with. A record shorter than its
    ``Content-Length`` says was cut off and fails the read.
    """
    lines = spark.read.option("lineSep", boundary).text(path).where("value <> ''")
    parts = lines.select("value", F.substring_index("value", GAP, 1).alias("head"))
    length = _field("head", "Content-Length").cast("int")
    block = F.substring(F.col("value").cast("binary"), F.octet_length("head") + len(GAP) + 1, length)
    whole = F.when(F.octet_length(block) == length, block).otherwise(F.raise_error(F.lit("WARC record is cut off")))
    return parts.select(
        _field("head", "WARC-Type").alias("type"),
        _field("head", "WARC-Record-ID").alias("record_id"),
        _field("head", "WARC-Concurrent-To").alias("concurrent_to"),
        _field("head", "WARC-Refers-To").alias("refers_to"),
        _field("head", "WARC-Target-URI").alias("url"),
        F.regexp_replace(_field("head", "WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        whole.alias("block"),
    )


_RESPONSE = ("type", "refers_to", "http_headers", "payload", "payload_bytes", "payload_digest")


def _captures(records: DataFrame) -> DataFrame:
    """One flat row per capture, so that what a query leaves out is not shuffled."""
    text = F.col("block").cast("string")
    answer = F.col("type").isin("response", "revisit")
    head = F.substring_index(text, GAP, 1)
    payload = F.expr(f"substring(block, octet_length(substring_index(cast(block as string), '{GAP}', 1)) + 5)")
    told = F.regexp_extract(head, r"(?im)^Content-Length:[ \t]*(\d+)", 1)
    stored = F.col("type") == "response"
    parts = records.withColumns(
        {
            "http_headers": F.when(answer, head),
            "payload": F.when(stored, payload),
            "payload_bytes": F.when(stored, F.octet_length(payload).cast("bigint")).when(answer & (told != ""), told.cast("bigint")),
            "payload_digest": F.when(stored, sha1_base32(payload)).when(answer, F.col("digest")),
            "text": F.when(~answer, text),
        }
    )

    def of(kind: Column, name: str) -> Column:
        return F.min_by(name, F.when(kind, F.col("record_id")))

    request, metadata = F.col("type") == "request", F.col("type") == "metadata"
    return parts.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.min("url").alias("url"),
        of(request, "text").alias("request"),
        of(metadata, "text").alias("metadata"),
        *[of(answer, c).alias(c) for c in _RESPONSE],
    )


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``(capture_id, url, request, response, metadata)``.

    Records belong to the capture that their ``concurrent_to`` names, or else to
    their own. ``response`` has ``type`` (response or revisit), ``refers_to``,
    ``http_headers``, ``payload``, ``payload_bytes`` and ``payload_digest``; those
    of a revisit describe the payload that it refers to. A missing record leaves
    nulls. Of several of one kind the one of smallest id counts.
    """
    return _captures(records).select("capture_id", "url", "request", F.struct(*_RESPONSE).alias("response"), "metadata")


def page_captures(records: DataFrame) -> DataFrame:
    """The page facts of an archive's captures: ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)``.

    Records are joined as in :func:`assemble`; payloads stay where they are read.
    """
    page = F.regexp_extract("metadata", r"(?m)^page-id: (-?\d+)", 1)
    first = F.regexp_extract("refers_to", r"^<urn:capture:(-?\d+):", 1)
    return _captures(records).select(
        F.when(page != "", page.cast("bigint")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.when(first != "", first.cast("bigint")).alias("refers_to"),
        "url",
    )
