"""Write web pages as WARC 1.1 archives (ISO 28500) with payload deduplication."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from playmart.llm.texts import text_or_empty
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize

PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CRLF = "\r\n"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest
    (id, URL) becomes the ``response`` and the rest become ``revisit`` records that refer to it.
    Null ids sort lowest and are omitted from the record, null URLs become ``about:blank``, and null
    HTML becomes an empty payload. Exact duplicate rows produce duplicate records. Other columns
    are ignored.

    Files are uncompressed and committed by Spark, so task retries leave no orphaned records.
    """
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    for character, encoded in (("\r", "%0D"), ("\n", "%0A"), (" ", "%20")):
        url = replace(url, lit(character), lit(encoded))
    captures = pages.select(
        struct("page_id", url.alias("url")).alias("page"),
        text_or_empty("html").alias("html"),
        F.sha1(text_or_empty("html")).alias("sha1"),
    )
    duplicate_payloads = (
        captures.where(octet_length("html") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    resolved = lookup_join(
        captures, materialize(duplicate_payloads.drop("n_pages")), ["sha1"], "left"
    )
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    resolved.select(_format_record(warc_date)).write.text(
        output_dir, compression="none", lineSep=_CRLF * 2
    )


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to uppercase base32 (RFC 4648)."""
    groups = (
        lpad(conv(sha1.substr(offset + 1, 10), 16, 32), 8, "0")
        for offset in range(0, 40, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _format_record(warc_date: str) -> Column:
    is_revisit = col("original") != col("page")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("html"),
        },
    )
    payload = when(is_revisit, "").otherwise(col("html"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page"),
            "WARC-Date": lit(warc_date),
            "WARC-Target-URI": col("page.url"),
            PAGE_ID_FIELD: col("page.page_id"),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32(col("sha1"))),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id("original")),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + octet_length(payload),
        },
    )
    return concat(warc_header, http_header, payload)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block with its terminating blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))


def _record_id(page_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's record id independently."""
    digest = md5(
        concat_ws(
            " ", "sha1", f"{page_col}.url", col(page_col)["page_id"].cast("string")
        )
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
