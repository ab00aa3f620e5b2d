"""Landed search pages: decode bodies once, split parseable pages from rejects, describe each page.

A page row has ``file_path, resource_type, ingestion_date, page_number, api_url, extraction_timestamp, body``.
The body is decoded with a single ``from_json`` over ``'[' + body + ']'``: the array has exactly one element
only when the body is one complete JSON object, so the same pass validates the page (cut-off text, trailing
garbage, empty text and non-objects all fail) and extracts its entries, keeping each resource as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.specs import PAGE_MANIFEST_SCHEMA

PAGE_COLUMNS = ["file_path", "resource_type", "ingestion_date", "page_number", "api_url", "extraction_timestamp", "body"]
_DOC_DDL = "array<struct<entry:array<struct<fullUrl:string,resource:string>>>>"
RESOURCE_HEADER_DDL = "resourceType string, id string, meta struct<lastUpdated:string>"


def json_files(pages: DataFrame) -> DataFrame:
    """Only files named ``*.json``; temporary files, markers and other strays are ignored."""
    return pages.where(F.col("file_path").endswith(".json"))


def in_folder(pages: DataFrame, resource_type: str) -> DataFrame:
    """Pages of one resource folder (a prefix filter that reaches the Parquet scan)."""
    return pages.where(F.col("file_path").startswith(f"raw/{resource_type}/"))


def parsed_once(rows: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add an expensive parsed column behind a generator, so it is computed once per row.

    Without the barrier the optimizer pushes filters on the parsed value below the projection and inlines the
    parse into both the filter and the projection, decoding every document two or three times.
    """
    return rows.select("*", F.explode(F.array(parsed)).alias(name))


# No NaN/Infinity literals: they are not JSON, and the validating scan in is_json_object rejects them too.
_STRICT = {"allowNonNumericNumbers": "false"}


def _wrapped() -> Column:
    return F.concat(F.lit("["), F.col("body"), F.lit("]"))


def _decoded(pages: DataFrame) -> DataFrame:
    return parsed_once(pages, "_doc", F.from_json(_wrapped(), _DOC_DDL, _STRICT))


def is_json_object(body: str = "body") -> Column:
    """True when the text is exactly one complete JSON object.

    Uses a validating scan (``json_array_length`` over the text wrapped in brackets) that builds no values, so
    it is cheaper than decoding the page; it agrees with the decoding check in ``decode_pages``.
    """
    one = F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))), F.lit(0)) == 1
    return one & F.col(body).rlike(r"^\s*\{")


def _is_valid() -> Column:
    return F.coalesce((F.size("_doc") == 1) & F.get(F.col("_doc"), 0).isNotNull(), F.lit(False))


def decode_pages(pages: DataFrame) -> DataFrame:
    """Every ``*.json`` page with ``is_valid`` and its ``entries`` array (NULL when absent or not decodable).

    The body column is dropped after decoding so it is not carried through later stages.
    """
    return (
        _decoded(json_files(pages))
        .withColumn("is_valid", _is_valid())
        .withColumn("entries", F.when(F.col("is_valid"), F.get(F.col("_doc"), 0)["entry"]))
        .withColumn("body_chars", F.length("body"))
        .drop("_doc", "body")
    )


def valid_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is one complete JSON object."""
    return decode_pages(pages).where("is_valid")


def rejected_pages(pages: DataFrame) -> DataFrame:
    """``*.json`` pages whose body is not one complete JSON object, set aside so loads can go on."""
    return (
        json_files(pages)
        .where(~is_json_object())
        .select("file_path", "resource_type", "ingestion_date", F.length("body").cast(T.IntegerType()).alias("body_chars"))
    )


def page_entries(pages: DataFrame) -> DataFrame:
    """One row per element of each valid page's top-level ``entry`` array.

    Columns: page lineage, ``entry_index`` (0-based), ``full_url``, ``resource_json`` (the resource as JSON text,
    NULL when absent).
    """
    exploded = valid_pages(pages).select(
        "file_path",
        "resource_type",
        "ingestion_date",
        "page_number",
        "api_url",
        "extraction_timestamp",
        F.posexplode("entries").alias("entry_index", "entry"),
    )
    return exploded.select(
        "file_path",
        "resource_type",
        "ingestion_date",
        "page_number",
        "api_url",
        "extraction_timestamp",
        F.col("entry_index").cast(T.IntegerType()),
        F.col("entry.fullUrl").alias("full_url"),
        F.col("entry.resource").alias("resource_json"),
    )


def entry_headers(pages: DataFrame) -> DataFrame:
    """Entries with ``entry_type``, ``resource_id`` and ``last_updated_text`` read from each resource's header."""
    head = F.from_json("resource_json", RESOURCE_HEADER_DDL)
    return (
        parsed_once(page_entries(pages), "_h", head)
        .withColumn("entry_type", F.col("_h.resourceType"))
        .withColumn("resource_id", F.col("_h.id"))
        .withColumn("last_updated_text", F.col("_h.meta.lastUpdated"))
        .drop("_h")
    )


def page_manifest(pages: DataFrame) -> DataFrame:
    """One row per ``*.json`` page file: resource, file, date, page number, URL, fetch time and entry count.

    ``entry_count`` is 0 when ``entry`` is absent, null or empty, and NULL when the body is not valid JSON.
    """
    d = decode_pages(pages)
    count = F.when(F.col("is_valid"), F.coalesce(F.array_size("entries"), F.lit(0)))
    return d.select(
        "resource_type",
        "file_path",
        F.col("ingestion_date").alias("partition_date"),
        F.col("page_number").cast(T.LongType()),
        "api_url",
        "extraction_timestamp",
        count.cast(T.LongType()).alias("entry_count"),
    ).select(*PAGE_MANIFEST_SCHEMA.fieldNames())


def late_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched on an earlier UTC day than the date folder they were landed in."""
    fetched = F.to_date("extraction_timestamp")
    return (
        json_files(pages)
        .where(F.col("extraction_timestamp").isNotNull())
        .where(fetched < F.to_date("ingestion_date"))
        .select(
            "file_path",
            "ingestion_date",
            "extraction_timestamp",
            F.datediff(F.to_date("ingestion_date"), fetched).cast(T.IntegerType()).alias("days_late"),
        )
    )
