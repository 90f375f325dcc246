"""Store web pages as WARC 1.1 records (ISO 28500), deduplicating payloads with revisit records."""

from datetime import datetime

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
    isnull,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from linecycle.functions.columns import ColumnOrName
from linecycle.llm.corpus import fingerprint, null_to_empty
from linecycle.operators.joins import lookup
from linecycle.sources.folders import delete_materialized, materialize

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to gzip files in a new folder.

    Spark writes each file as a single gzip stream; use ``normalise_archives`` to enable random access.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ID (nulls last) becomes a response record, and the others become revisit
    records that refer to it. Rows tied on that ID are all responses, and duplicate rows produce duplicate records. A
    null or empty URL is written as ``about:blank``, and a null ID omits the ``Page-ID`` header. ``captured_at`` must
    be in UTC and sets the date of every record. Other columns are ignored.
    """
    df = pages.select(
        "page_id", _target_uri("url").alias("uri"), null_to_empty("html").alias("html")
    )
    df = df.withColumn("key", fingerprint("html")).withColumn(
        "record_id", _record_id("page_id", "uri", "key")
    )
    first_page = F.min(
        struct(isnull("page_id").alias("unnumbered"), "page_id", "uri", "record_id")
    ).alias("first")
    payload_groups = df.filter(octet_length("html") >= min_revisit_bytes).groupBy("key")
    # Join only duplicate payloads. Materializing gives Spark their size, so a small set avoids shuffling the pages.
    duplicates_df = materialize(
        payload_groups.agg(first_page, count("*").alias("n")).filter("n > 1").drop("n")
    )
    records_df = lookup(df, duplicates_df, "key").select(_format_record(captured_at))
    records_df.write.text(folder, compression="gzip", lineSep="\r\n\r\n")
    delete_materialized(duplicates_df)


def list_captures(records_df: DataFrame) -> DataFrame:
    """Summarise the response and revisit records returned by ``read_archives``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``. The size
    and digest are computed from the stored payload. For a revisit they come from the referenced response, whose page
    ID is ``refers_to``. All three are null if that response is missing from the archives.
    """
    headers = col("headers")
    captures_df = materialize(
        records_df.filter(headers["warc-type"].isin(RESPONSE, REVISIT)).select(
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
            octet_length("payload").cast("long").alias("payload_bytes"),
            payload_digest("payload").alias("payload_digest"),
        )
    )
    response_groups = captures_df.filter(col("record_type") == RESPONSE).groupBy(
        "response_id"
    )
    responses_df = response_groups.agg(
        F.min(struct("page_id", "payload_bytes", "payload_digest")).alias("response")
    )
    return lookup(captures_df, responses_df, "response_id").select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        when(col("record_type") == REVISIT, col("response.page_id")).alias("refers_to"),
        "url",
    )


def payload_digest(payload: ColumnOrName) -> Column:
    """Return the SHA-1 digest in uppercase Base32. Each group of ten hex digits maps to eight Base32 digits."""
    hex_groups = regexp_extract_all(sha1(payload), lit("(.{10})"))
    base32_digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        base32_digits,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _format_record(captured_at: datetime) -> Column:
    is_revisit = col("first").isNotNull() & ~col("page_id").eqNullSafe(
        col("first.page_id")
    )
    content = concat(
        format_string(_HTTP_HEADER_TEMPLATE, octet_length("html")),
        when(is_revisit, "").otherwise(col("html")),
    )
    headers = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest("html")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("first.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.uri")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(content),
    }
    # A null value makes the whole header line null, which concat_ws skips.
    header_lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), content)


def _target_uri(url_col: str) -> Column:
    """Percent-encode whitespace in the URL to prevent header injection."""
    uri = coalesce(nullif(url_col, lit("")), lit("about:blank"))
    for char in "\t\n\v\f\r ":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
