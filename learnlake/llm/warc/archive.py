"""Write web pages to WARC archives with payload deduplication, and read them back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from learnlake.llm.lookup import LookupTable
from learnlake.llm.warc.source import read_warc, write_warc
from learnlake.operators.frames import alias_columns
from learnlake.runtime.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 1000

_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest id is stored as a response,
    and the others as revisit records that refer to it. Null ids sort lowest, and ties are broken by a row hash.
    Duplicate rows produce duplicate records. Null HTML is treated as empty, a null id or URL is omitted from the
    record, and extra columns are ignored. Empty input produces an empty folder.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    captures = captures.withColumn("content", unhex(sha2("payload", 256))).withColumn(
        "record_id", _record_id()
    )

    payload_groups = captures.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    payload_stats = payload_groups.agg(
        *alias_columns(
            original="max(struct(page_id, record_id)).record_id", copies="count(*)"
        )
    )
    originals = LookupTable(
        payload_stats.filter("copies > 1").drop("copies"), "content"
    )

    is_revisit = coalesce(col("original") != col("record_id"), lit(False))
    columns = alias_columns(
        record_type=when(is_revisit, REVISIT).otherwise(RESPONSE),
        date=lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        target_uri="url",
        payload_digest="concat('sha1:', sha1(payload))",
        refers_to=when(is_revisit, col("original")),
        content_type="'application/http; msgtype=response'",
        fields=create_map(
            *(lit(_PAGE_ID_FIELD), col("page_id").cast("string")),
            *(lit("WARC-Profile"), when(is_revisit, _REVISIT_PROFILE)),
        ),
        http_status="200",
        http_fields="map('Content-Type', 'text/html; charset=utf-8', 'Content-Length', string(length(payload)))",
        payload=when(~is_revisit, col("payload")),
    )
    write_warc(
        originals.join(captures, ["record_id"], "left").select("record_id", *columns),
        folder,
    )


def read_pages(
    spark: SparkSession, folder: str, **payload_columns: Column
) -> DataFrame:
    """Read ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload_columns`` for each response or revisit.

    Each payload column is an expression over ``payload``, such as ``html=F.col("payload").cast("string")``. A revisit
    takes these columns from the original response, and its ``refers_to`` is that response's ``page_id``. All of them
    are null if the original response is not in the folder.
    """
    common_columns = ["record_type", "target_uri", "fields"]
    page_columns = alias_columns(
        page_id=col("fields")[_PAGE_ID_FIELD.lower()].try_cast("long"), url="target_uri"
    )
    responses = read_warc(
        spark,
        folder,
        [*common_columns, "record_id", "payload"],
        col("record_type") == RESPONSE,
    )
    responses = materialize(
        responses.select(
            *page_columns, "record_type", "record_id", *alias_columns(**payload_columns)
        ),
        "responses",
    )
    revisits = read_warc(
        spark, folder, [*common_columns, "refers_to"], col("record_type") == REVISIT
    )
    revisits = materialize(
        revisits.select(
            *page_columns, "record_type", col("refers_to").alias("record_id")
        ),
        "revisits",
    )

    referenced = responses.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    originals = referenced.selectExpr(
        "record_id", "page_id AS refers_to", *payload_columns
    ).dropDuplicates(["record_id"])
    resolved_revisits = LookupTable(originals, "record_id").join(
        revisits, ["page_id", "url"], "left"
    )
    pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", *payload_columns)


def read_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``url`` and ``location`` of each archived HTTP redirect for the URL filter, without decoding payloads."""
    columns = ["record_type", "target_uri", "http_status", "http_fields"]
    responses = read_warc(spark, folder, columns, col("record_type") == RESPONSE)
    redirects = responses.filter(
        "http_status BETWEEN 300 AND 399 AND http_fields['location'] IS NOT NULL"
    )
    return redirects.selectExpr(
        "target_uri AS url", "http_fields['location'] AS location"
    )


def _record_id() -> Column:
    """Build a deterministic version 8 UUID from the row, so that a retried task writes the same ids."""
    row_hash = sha2(to_json(struct("page_id", "url", "content")), 256)
    return regexp_replace(
        row_hash, r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )
