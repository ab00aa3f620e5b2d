"""The raw zone: every fetched search page stored verbatim, by resource and date.

Layout: ``<root>/resource_type=<Resource>/ingestion_date=<YYYY-MM-DD>/part-*.json``; each file holds one JSON line for a page,
with its original name, page number, URL, fetch time and the body as a string, so the body comes back character for
character. A page has a file of its own unless its load asks for several in each: to create, list and open a file costs more
than to read a page, so large loads take ``PAGES_PER_FILE``.
Writes use dynamic partition overwrite: a rerun replaces each resource-date folder it writes, with no stale pages
left in it, and leaves the other folders alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("page_number", T.LongType()),
        T.StructField("api_url", T.StringType()),
        T.StructField("extraction_timestamp", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("ingestion_date", T.StringType()),
    ]
)

#: Keeps the microseconds of fetch times, which the default format cuts to milliseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: Most pages in a file of a large load; of 50 resources each, they take about 20 MB.
PAGES_PER_FILE = 500


def logical_path(resource_type="resource_type", ingestion_date="ingestion_date", page_number="page_number"):
    """``raw/<resource>/<date>/page_<n>.json``: the page's name in the raw zone, independent of file names."""
    return F.concat(
        F.lit("raw/"), F.col(resource_type), F.lit("/"), F.col(ingestion_date), F.lit("/page_"),
        F.col(page_number).cast("string"), F.lit(".json"),
    )


def land_pages(pages: DataFrame, root: str, fetched_only: bool = True, pages_per_file: int = 1) -> None:
    """Store pages under ``root``, up to ``pages_per_file`` in each file, keeping each page's original name.

    By default only fetched pages (``page_number`` not NULL) are landed; ``fetched_only=False`` lands every
    ``*.json`` file, which streams over the zone need to see everything a batch load would read.

    Writing a file per page is per-page work, so pages are spread by their unique path then. Otherwise those of a folder go
    together, in parts of even size.
    """
    keep = F.col("page_number").isNotNull() if fetched_only else F.col("file_path").endswith(".json")
    fetched = pages.where(keep).select(*RAW_SCHEMA.fieldNames())
    folder = [F.col("resource_type"), F.col("ingestion_date")]
    spread = fetched.repartition("file_path") if pages_per_file == 1 else fetched.hint("rebalance", *folder)
    (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", pages_per_file)
        .option("ignoreNullFields", False)
        .option("timestampFormat", TIME_FORMAT)
        .partitionBy("resource_type", "ingestion_date")
        .json(root)
    )


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed pages in the page-table layout (``file_path`` is the page's logical name)."""
    raw = spark.read.schema(RAW_SCHEMA).option("pathGlobFilter", "*.json").option("timestampFormat", TIME_FORMAT).json(root)
    return with_page_columns(raw)


def with_page_columns(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.coalesce(F.col("file_path"), logical_path()).alias("file_path"),
        "resource_type",
        "ingestion_date",
        "page_number",
        "api_url",
        "extraction_timestamp",
        "body",
    )


def landing_report(landed: DataFrame) -> DataFrame:
    """What was stored: one row per page, named ``raw/<resource>/<date>/page_<n>.json``, with its body length."""
    return landed.select(
        logical_path().alias("file_path"),
        "resource_type",
        "ingestion_date",
        "page_number",
        "api_url",
        "extraction_timestamp",
        F.length("body").cast(T.IntegerType()).alias("body_chars"),
    )


_FOLDER_PATH = r"raw/([^/]+)/(\d{4}-\d{2}-\d{2})/([^/]+)$"


def read_page_files(spark: SparkSession, root: str, api_url: str | None = None) -> DataFrame:
    """Pages kept as one pretty-printed file each under ``<root>/<Resource>/<YYYY-MM-DD>/page_<n>.json``.

    Each ``*.json`` file is read whole (``wholetext``), so the body is exactly the file's text; the resource and
    date come from the folder names and the page number from the file name. Such files carry no fetch metadata:
    ``api_url`` is the given value (or NULL) and ``extraction_timestamp`` is NULL.
    """
    files = spark.read.text(root, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True)
    name = F.concat(F.lit("raw/"), F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+/[^/]+)$", 1))
    return files.select(
        name.alias("file_path"),
        F.regexp_extract(name, _FOLDER_PATH, 1).alias("resource_type"),
        F.regexp_extract(name, _FOLDER_PATH, 2).alias("ingestion_date"),
        F.regexp_extract(name, r"page_(\d+)\.json$", 1).try_cast(T.LongType()).alias("page_number"),
        F.lit(api_url).cast(T.StringType()).alias("api_url"),
        F.lit(None).cast(T.TimestampType()).alias("extraction_timestamp"),
        F.col("value").alias("body"),
    )
