"""Write web pages as WARC 1.1 records with deduplicated payloads."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    isnotnull,
    lit,
    lpad,
    md5,
    nvl,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    transform,
    translate,
    unhex,
    when,
)

from cepmill.functions.text import null_if_empty
from cepmill.llm.corpus import deduplicate_by_id
from cepmill.scratch import materialize
from cepmill.skew.joins import LookupTable, salted_join

PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The Base32 alphabets of Spark's `conv` and RFC 4648, respectively.
_BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one record per page (page_id, url, html) into a new folder, one gzip stream per task.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest
    id is written as a response and the rest as revisit records. Null html becomes an empty payload,
    and a null URL falls back to a URN. Rows with a null id are dropped, ids are deduplicated, and
    other columns are ignored. Use `warc.normalize_archives` to make the files seekable.
    """
    html = coalesce(col("html").cast("string"), lit("")).alias("html")
    columns = col("page_id").cast("long"), col("url").cast("string"), html
    pages = deduplicate_by_id(pages.select(*columns), "page_id")
    revisits = LookupTable(_find_revisits(pages, min_revisit_bytes), "page_id")
    records = revisits.attach_to(pages).select(_format_record(captured_at))
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep="\r\n\r\n")


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the format used by WARC tools."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0"))
    return translate(array_join(digits, ""), *_BASE32_ALPHABETS)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate's `page_id` to its `original`. Uses SHA-256, as SHA-1 can be forged."""
    eligible = pages.filter(octet_length("html") >= min_bytes)
    digests = materialize(
        eligible.select("page_id", unhex(sha2("html", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("count")
    )
    duplicate_groups = materialize(groups.filter(col("count") > 1))
    matched_pages = salted_join(
        digests, duplicate_groups, ["digest"], "inner", key_counts=duplicate_groups
    )
    return matched_pages.filter("page_id != original").select("page_id", "original")


def _format_record(captured_at: datetime) -> Column:
    is_revisit = isnotnull("original")
    html = col("html")
    http_header = format_string(_HTTP_HEADER_TEMPLATE, octet_length(html))
    block = when(is_revisit, http_header).otherwise(concat(http_header, html))
    # Strip control characters to prevent header injection through line breaks in the URL.
    url = replace(regexp_replace("url", r"\p{Cntrl}", ""), lit(" "), lit("%20"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), captured_at),
        "WARC-Date": lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": nvl(
            null_if_empty(url), format_string("urn:page:%d", "page_id")
        ),
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(html)),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("original"), captured_at),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block).cast("string"),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), block)


def _record_id(page_id: Column, captured_at: datetime) -> Column:
    """Build a name-based UUID so that a revisit can refer to a record written by another task."""
    digest = md5(concat(lit(f"{captured_at.timestamp()}/"), page_id.cast("string")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
